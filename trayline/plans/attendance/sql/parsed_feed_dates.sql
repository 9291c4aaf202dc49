-- Each line's date text beside its date.
-- uses: readable_dates
SELECT f.seq, f.att_date AS date_text, d.day AS att_date
FROM attendance_feeds f
LEFT JOIN readable_dates d ON d.date_text = f.att_date
