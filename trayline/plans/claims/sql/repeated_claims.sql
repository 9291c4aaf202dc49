-- School meals claimed on several lines.
-- uses: cleaned_claims
WITH marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY school_name, sale_date, meal_type, total_meal_count ORDER BY seq
        ) > 1 AS is_copy
    FROM cleaned_claims
    WHERE school_name IS NOT NULL AND sale_date IS NOT NULL AND meal_type IS NOT NULL
)
SELECT
    school_name,
    sale_date,
    meal_type,
    count(*) AS line_count,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) FILTER (is_copy) AS copy_count,
    coalesce(sum(total_meal_count), 0)::BIGINT AS claimed,
    coalesce(sum(total_meal_count) FILTER (is_copy), 0)::BIGINT AS copied_meals
FROM marked
GROUP BY school_name, sale_date, meal_type
HAVING line_count > 1
