-- The name under which each line counts.
-- uses: feed_lines
SELECT
    seq,
    school_name,
    CASE
        WHEN feed = 3 THEN regexp_replace(school_name, ' Middle School$', ' College Preparatory')
        ELSE school_name
    END AS counted_as
FROM feed_lines
