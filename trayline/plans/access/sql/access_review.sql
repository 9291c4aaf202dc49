-- Stored roles that do not fit the job title.
-- uses: role_codes, title_roles
SELECT
    user_id,
    role_assignment_id,
    role_name AS expected_role,
    role AS held_role,
    CASE
        WHEN role_assignment_id IS NULL THEN 'no_assignment'
        WHEN role IS NULL THEN 'unknown_role'
        WHEN role ILIKE 'agent' THEN 'kept_agent'
        ELSE 'wrong_role'
    END AS finding
FROM app_users u
LEFT JOIN role_assignments USING (user_id)
LEFT JOIN role_codes USING (role_id)
JOIN title_roles t ON t.job_title IS NOT DISTINCT FROM u.job_title
WHERE lower(role) IS DISTINCT FROM lower(role_name)
