-- School days whose records disagree.
-- uses: consolidate_attendance
SELECT
    school_name,
    att_date,
    count(*) AS row_count,
    count(DISTINCT feed) AS feed_count,
    first(attendance ORDER BY feed, seq) AS used_attendance,
    min(attendance) AS min_attendance,
    max(attendance) AS max_attendance
FROM consolidate_attendance
WHERE school_name IS NOT NULL AND att_date IS NOT NULL
GROUP BY school_name, att_date
HAVING count(DISTINCT coalesce(attendance::VARCHAR, 'none')) > 1
