-- The attendance records, with only region BASN's middle schools merged, in feeds 3 and 5.
-- uses: feed_lines
WITH listed AS (
    SELECT DISTINCT campus || ending AS old_name, campus || ' College Preparatory' AS new_name
    FROM schools
    JOIN code_lists ON code_id = region_id AND kind = 'region' AND label = 'BASN'
    CROSS JOIN (VALUES (' Middle School'), (' College Preparatory')) endings (ending)
),
marked AS (
    SELECT * FROM feed_lines LEFT JOIN listed ON feed IN (3, 5) AND school_name = old_name
),
records AS (
    SELECT seq, feed, school_name, att_date, membership, absences, 1 AS line_count
    FROM marked
    WHERE new_name IS NULL
    UNION ALL
    SELECT
        min(seq), feed, new_name, att_date,
        coalesce(sum(membership), 0)::BIGINT, coalesce(sum(absences), 0), count(*)
    FROM marked
    WHERE new_name IS NOT NULL AND att_date IS NOT NULL
    GROUP BY feed, new_name, att_date
)
SELECT
    seq,
    feed,
    school_name,
    att_date,
    membership,
    round_even(r.absences, 0)::BIGINT AS absences,
    membership - round_even(r.absences, 0)::BIGINT AS attendance,
    line_count
FROM records r
