-- Claims with a modified z-score beyond 3.5.
-- uses: cleaned_claims
WITH centred AS (
    SELECT
        seq, school_name, sale_date, meal_type, total_meal_count,
        median(total_meal_count) OVER (PARTITION BY school_name, meal_type) AS median_count
    FROM cleaned_claims
    WHERE school_name IS NOT NULL AND meal_type IS NOT NULL AND total_meal_count IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY school_name, meal_type) >= 10
),
scaled AS (
    SELECT
        *,
        median(abs(total_meal_count - median_count))
            OVER (PARTITION BY school_name, meal_type) AS mad
    FROM centred
)
SELECT *, (total_meal_count - median_count) * 0.6745 / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
