-- Monthly attendance averages per school.
-- uses: school_day_attendance
WITH months AS (
    SELECT
        school_name,
        date_trunc('month', att_date)::DATE AS month_start,
        count(*) AS day_count,
        avg(membership) AS average_membership,
        avg(attendance) AS average_attendance,
        CASE WHEN sum(membership) > 0 THEN sum(attendance) / sum(membership) END AS attendance_rate
    FROM school_day_attendance
    WHERE attendance IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.attendance_rate - earlier.attendance_rate AS rate_change
FROM months m
LEFT JOIN months earlier
    ON earlier.school_name = m.school_name
    AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
