-- Each sync request with its validity, role and stored user.
-- uses: title_roles
SELECT
    seq,
    email IS NOT NULL
        AND greatest(length(email), length(display_name), length(r.job_title)) <= 100 AS accepted,
    t.role_name,
    t.role_id,
    (SELECT min(user_id) FROM app_users u WHERE lower(u.email) = lower(r.email)) AS user_id
FROM access_requests r
JOIN title_roles t ON t.job_title IS NOT DISTINCT FROM r.job_title
WHERE request_type = 'sync'
