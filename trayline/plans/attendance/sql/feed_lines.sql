-- The feed lines with real dates, and null for empty names and non-finite absences.
-- uses: readable_dates
SELECT
    seq,
    feed,
    nullif(school_name, '') AS school_name,
    day AS att_date,
    membership,
    CASE WHEN isfinite(absences) THEN absences END AS absences,
    attendance AS stored_attendance
FROM attendance_feeds
LEFT JOIN readable_dates ON date_text = attendance_feeds.att_date
