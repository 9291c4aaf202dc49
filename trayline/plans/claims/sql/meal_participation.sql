-- Meals claimed per student present, by region, day and meal.
-- uses: audited_claims
WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY region, sale_date, meal_type, school_name) = 1 AS is_first
    FROM audited_claims
    WHERE attendance > 0 AND region IS NOT NULL AND meal_type IS NOT NULL
)
SELECT
    region,
    sale_date,
    meal_type,
    count(DISTINCT school_name) AS school_count,
    sum(total_meal_count)::BIGINT AS claimed,
    (sum(m.attendance) FILTER (is_first))::BIGINT AS attendance,
    claimed / sum(m.attendance) FILTER (is_first) AS participation
FROM marked m
GROUP BY region, sale_date, meal_type
