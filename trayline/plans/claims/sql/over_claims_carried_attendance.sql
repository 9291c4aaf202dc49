-- Claims without a figure of their own day, against the latest of the week before.
-- uses: claim_audit_status, school_day_attendance
SELECT
    c.seq, c.school_name, c.sale_date, c.total_meal_count, a.att_date, a.attendance,
    c.total_meal_count > a.attendance AS is_over
FROM claim_audit_status c
LEFT JOIN school_day_attendance a
    ON a.school_name = c.school_name
    AND a.attendance IS NOT NULL
    AND a.att_date BETWEEN c.sale_date - 7 AND c.sale_date - 1
WHERE c.status IN ('no_day', 'no_attendance') AND c.total_meal_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY a.att_date DESC) = 1
