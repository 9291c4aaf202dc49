-- Each stored user's first role, and their lowest Agent role if they hold one.
-- uses: role_codes
SELECT
    user_id,
    first(role_id ORDER BY role_assignment_id) AS first_role_id,
    min(role_id) FILTER (role ILIKE 'agent') AS permanent_role_id
FROM role_assignments
SEMI JOIN app_users USING (user_id)
LEFT JOIN role_codes USING (role_id)
GROUP BY user_id
