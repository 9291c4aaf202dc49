-- The notices that reach each address.
-- uses: addressed_notices
WITH deliveries AS (
    SELECT lower(to_email) AS email, * FROM addressed_notices
    UNION
    SELECT lower(cc_email), * FROM addressed_notices
)
SELECT
    email,
    count(*) FILTER (email = lower(to_email)) AS addressed_count,
    count(*) - addressed_count AS copied_count,
    sum(d.issue_count)::BIGINT AS issue_count,
    sum(d.meals_over)::BIGINT AS meals_over,
    first(school_name ORDER BY d.meals_over DESC, school_name) AS worst_school
FROM deliveries d
WHERE email IS NOT NULL
GROUP BY email
