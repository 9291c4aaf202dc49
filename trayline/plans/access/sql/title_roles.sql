-- The role name and code that each job title in use, and a null one, earns.
-- uses: role_codes
WITH titles AS (
    SELECT
        job_title,
        CASE
            WHEN regexp_matches(lower(job_title), 'cafeteria (assistant )?manager')
                THEN 'Cafeteria Manager'
            WHEN contains(lower(job_title), 'regional manager') THEN 'Support Cafeteria Manager'
            WHEN contains(lower(job_title), 'special diet manager') THEN 'Agent'
            ELSE 'No Access'
        END AS role_name
    FROM (
        SELECT job_title FROM access_requests
        UNION SELECT job_title FROM app_users
        UNION SELECT NULL
    )
)
SELECT job_title, role_name, min(role_id) AS role_id
FROM titles
LEFT JOIN role_codes ON lower(role) = lower(role_name)
GROUP BY job_title, role_name
