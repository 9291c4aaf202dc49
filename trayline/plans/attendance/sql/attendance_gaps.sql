-- Runs of a feed's school days that lack one of its regular schools.
-- uses: consolidate_attendance
WITH reported AS (
    SELECT DISTINCT feed, school_name, att_date
    FROM consolidate_attendance
    WHERE school_name IS NOT NULL AND att_date IS NOT NULL
),
full_dates AS (
    SELECT feed, att_date
    FROM reported
    GROUP BY feed, att_date
    QUALIFY 2 * count(*) >= max(count(*)) OVER (PARTITION BY feed)
),
grid AS (
    SELECT feed, school_name, att_date, reported.feed IS NOT NULL AS is_reported
    FROM (SELECT DISTINCT feed, school_name FROM reported)
    JOIN full_dates USING (feed)
    LEFT JOIN reported USING (feed, school_name, att_date)
),
runs AS (
    SELECT *, sum(is_reported::INT) OVER (school ORDER BY att_date) AS run
    FROM grid
    WINDOW school AS (PARTITION BY feed, school_name)
    QUALIFY 2 * sum(is_reported::INT) OVER school >= count(*) OVER school
)
SELECT
    feed, school_name, min(att_date) AS first_date, max(att_date) AS last_date,
    count(*) AS day_count
FROM runs
WHERE NOT is_reported
GROUP BY feed, school_name, run
