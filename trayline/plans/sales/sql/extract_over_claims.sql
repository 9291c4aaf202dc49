-- School meals served above attendance.
-- uses: served_meals, school_day_attendance
SELECT
    s.school_name, sale_date, meal_type, total_meal_count AS served, attendance,
    served - attendance AS meals_over
FROM served_meals s
JOIN school_day_attendance a ON a.school_name = s.school_name AND a.att_date = s.sale_date
WHERE served > attendance
