-- School meals that were over as first reported, or are as last reported.
-- uses: cleaned_claims, consolidate_attendance
WITH meals AS (
    SELECT
        school_name,
        sale_date,
        meal_type,
        first(total_meal_count ORDER BY seq) AS first_claimed,
        last(total_meal_count ORDER BY seq) AS last_claimed
    FROM cleaned_claims
    GROUP BY ALL
),
days AS (
    SELECT
        school_name,
        att_date AS sale_date,
        first(attendance ORDER BY feed, seq) AS first_attendance,
        last(attendance ORDER BY seq) AS last_attendance
    FROM consolidate_attendance
    GROUP BY ALL
)
SELECT
    school_name, sale_date, meal_type,
    first_claimed, first_attendance, last_claimed, last_attendance,
    CASE
        WHEN first_claimed > first_attendance AND last_claimed > last_attendance THEN 'open'
        WHEN first_claimed > first_attendance THEN 'resolved'
        WHEN last_claimed > last_attendance THEN 'new'
    END AS outcome
FROM meals
JOIN days USING (school_name, sale_date)
WHERE outcome IS NOT NULL
