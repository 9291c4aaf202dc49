-- Daily counts per school and meal, against earlier days.
-- uses: cleaned_claims
WITH days AS (
    SELECT school_name, meal_type, sale_date, sum(total_meal_count)::BIGINT AS claimed
    FROM cleaned_claims
    WHERE total_meal_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    avg(e.claimed) FILTER (e.sale_date >= d.sale_date - 13) AS trailing_mean,
    d.claimed - max(e.claimed) FILTER (e.sale_date = d.sale_date - 7) AS week_change,
    (sum(e.claimed) FILTER (e.sale_date >= date_trunc('month', d.sale_date)))::BIGINT
        AS month_to_date
FROM days d
JOIN days e
    ON e.school_name = d.school_name AND e.meal_type = d.meal_type AND e.sale_date <= d.sale_date
GROUP BY d.school_name, d.meal_type, d.sale_date, d.claimed
