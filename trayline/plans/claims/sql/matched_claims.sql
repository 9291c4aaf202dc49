-- The claims whose school reported that day.
-- uses: cleaned_claims, school_day_attendance
SELECT c.*, a.attendance
FROM cleaned_claims c
JOIN school_day_attendance a ON a.school_name = c.school_name AND a.att_date = c.sale_date
