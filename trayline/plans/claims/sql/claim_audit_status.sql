-- Every claim with the outcome of its test, or the reason for there being none.
-- uses: cleaned_claims, school_day_attendance
SELECT
    c.*,
    a.attendance,
    CASE
        WHEN c.school_name IS NULL THEN 'no_name'
        WHEN c.sale_date IS NULL THEN 'no_date'
        WHEN c.school_name NOT IN (SELECT school_name FROM school_day_attendance)
            THEN 'unknown_school'
        WHEN a.seq IS NULL THEN 'no_day'
        WHEN a.attendance IS NULL THEN 'no_attendance'
        WHEN c.total_meal_count IS NULL THEN 'no_count'
        WHEN c.total_meal_count > a.attendance THEN 'over'
        ELSE 'within'
    END AS status
FROM cleaned_claims c
LEFT JOIN school_day_attendance a ON a.school_name = c.school_name AND a.att_date = c.sale_date
