-- The dashboard's facts: daily meals with attendance.
-- uses: daily_meal_counts, school_day_attendance
SELECT
    campus || ' ' || site AS school_name,
    d.*,
    attendance,
    if(attendance > 0, total_meal_count / attendance, NULL) AS participation,
    if(total_meal_count < attendance, 0, total_meal_count - attendance) AS meals_over,
    date_trunc('month', sale_date)::DATE AS month_start
FROM daily_meal_counts d
LEFT JOIN school_day_attendance a
    ON a.school_name = campus || ' ' || site AND a.att_date = d.sale_date
