-- Whether each line belongs to a merged school.
-- uses: feed_lines, relabelled_schools
SELECT
    seq,
    feed,
    l.school_name,
    coalesce(feed = 3 AND ends_with(counted_as, ' College Preparatory'), false) AS is_merged
FROM feed_lines l
JOIN relabelled_schools USING (seq)
