-- The issues when names are matched in one spelling.
-- uses: cleaned_claims, consolidate_attendance, over_claims
WITH keys AS (
    SELECT
        school_name,
        regexp_replace(
            trim(regexp_replace(replace(lower(school_name), '&', 'and'), ' +', ' ', 'g'), ' '),
            ' college prep$',
            ' college preparatory'
        ) AS school_key
    FROM (
        SELECT school_name FROM cleaned_claims
        UNION
        SELECT school_name FROM consolidate_attendance
    )
),
days AS (
    SELECT school_key, att_date AS sale_date, attendance
    FROM consolidate_attendance
    JOIN keys USING (school_name)
    QUALIFY row_number() OVER (PARTITION BY school_key, att_date ORDER BY feed, seq) = 1
)
SELECT
    seq, school_name, school_key, sale_date, meal_type, total_meal_count, attendance,
    total_meal_count - attendance AS meals_over,
    seq NOT IN (SELECT seq FROM over_claims) AS newly_found
FROM cleaned_claims
JOIN keys USING (school_name)
JOIN days USING (school_key, sale_date)
WHERE total_meal_count > attendance
