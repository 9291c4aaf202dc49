-- Schools whose name contains several campuses.
-- uses: campus_candidates
SELECT
    school_name,
    count(DISTINCT lower(campus)) AS campus_count,
    min(seq) AS chosen_seq,
    first(campus ORDER BY seq) AS chosen_campus,
    first(seq ORDER BY length(campus) DESC, seq) AS longest_seq,
    first(campus ORDER BY length(campus) DESC, seq) AS longest_campus,
    chosen_seq <> longest_seq AS misrouted
FROM campus_candidates
GROUP BY school_name
HAVING campus_count > 1
