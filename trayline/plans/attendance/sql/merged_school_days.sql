-- The summed counts of merged schools.
-- uses: feed_lines, relabelled_schools
SELECT
    feed,
    counted_as AS school_name,
    att_date,
    min(seq) AS seq,
    coalesce(sum(membership), 0)::BIGINT AS membership,
    coalesce(sum(absences), 0) AS absences
FROM feed_lines
JOIN relabelled_schools USING (seq)
WHERE feed = 3 AND ends_with(counted_as, ' College Preparatory') AND att_date IS NOT NULL
GROUP BY feed, counted_as, att_date
