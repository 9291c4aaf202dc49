-- Monthly meals per school and meal type, capped at daily attendance.
-- uses: served_meals, school_day_attendance
SELECT
    s.school_name,
    date_trunc('month', sale_date)::DATE AS month_start,
    meal_type,
    count(*) AS serving_days,
    count(*) - count(attendance) AS unchecked_days,
    sum(COLUMNS('_count$'))::BIGINT,
    sum(
        if(attendance IS NULL, 0, greatest(s.total_meal_count - greatest(attendance, 0), 0))
    )::BIGINT AS disallowed_count,
    sum(s.total_meal_count)::BIGINT - disallowed_count AS allowed_count
FROM served_meals s
LEFT JOIN school_day_attendance a ON a.school_name = s.school_name AND a.att_date = s.sale_date
GROUP BY s.school_name, month_start, meal_type
