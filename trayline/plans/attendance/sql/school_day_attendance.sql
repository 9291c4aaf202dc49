-- The record that counts for each school and day.
-- uses: consolidate_attendance
SELECT school_name, att_date, feed, seq, membership, absences, attendance
FROM consolidate_attendance
WHERE school_name IS NOT NULL AND att_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_name, att_date ORDER BY feed, seq) = 1
