-- The feed lines with ISO dates and nothing else changed.
-- uses: iso_feed_dates
SELECT
    seq, feed, nullif(school_name, '') AS school_name, d.att_date, membership, absences, attendance
FROM attendance_feeds
JOIN iso_feed_dates d USING (seq)
