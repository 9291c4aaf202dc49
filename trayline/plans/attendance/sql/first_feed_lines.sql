-- The unmerged line with precedence for each school and day.
-- uses: feed_lines
SELECT school_name, att_date, feed, seq
FROM feed_lines
WHERE school_name IS NOT NULL AND att_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_name, att_date ORDER BY feed, seq) = 1
