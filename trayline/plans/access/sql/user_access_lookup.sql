-- The accounts, assignments and exceptions of each requested e-mail.
-- uses: role_codes, append_role_exceptions
SELECT
    e.email, user_id, display_name, job_title, role_assignment_id, role_id,
    role AS role_name,
    (SELECT count(*) FROM append_role_exceptions x WHERE lower(x.email) = e.email)
        AS exception_count
FROM (SELECT DISTINCT lower(email) AS email FROM access_requests WHERE email IS NOT NULL) e
LEFT JOIN app_users u ON lower(u.email) = e.email
LEFT JOIN role_assignments USING (user_id)
LEFT JOIN role_codes USING (role_id)
