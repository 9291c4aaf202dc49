-- The attendance records of all feeds, with merged schools summed.
-- uses: feed_lines, lines_to_merge, merged_school_days
SELECT
    seq,
    feed,
    school_name,
    att_date,
    membership,
    round_even(r.absences, 0)::BIGINT AS absences,
    membership - round_even(r.absences, 0)::BIGINT AS attendance
FROM (
    SELECT * FROM feed_lines WHERE seq IN (SELECT seq FROM lines_to_merge WHERE NOT is_merged)
    UNION ALL BY NAME
    SELECT * FROM merged_school_days
) r
