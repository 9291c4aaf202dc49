-- The role that each stored user's title leads to, unless they are an Agent.
-- uses: title_roles, standing_roles
SELECT
    user_id,
    t.role_id AS title_role_id,
    permanent_role_id,
    coalesce(permanent_role_id, t.role_id) AS target_role_id
FROM app_users u
JOIN title_roles t ON t.job_title IS NOT DISTINCT FROM u.job_title
LEFT JOIN standing_roles USING (user_id)
