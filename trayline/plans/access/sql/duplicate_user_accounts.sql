-- The accounts beyond the first under one e-mail.
WITH keyed AS (
    SELECT
        user_id,
        trim(lower(email), ' ') AS email_key,
        min(user_id) OVER (PARTITION BY email_key) AS primary_user_id
    FROM app_users
),
held AS (
    SELECT DISTINCT user_id, role_id FROM role_assignments
)
SELECT
    k.*,
    count(own.role_assignment_id) AS assignment_count,
    count(DISTINCT own.role_id) FILTER (shared.role_id IS NULL) AS extra_role_count
FROM keyed k
LEFT JOIN role_assignments own ON own.user_id = k.user_id
LEFT JOIN held shared ON shared.user_id = k.primary_user_id AND shared.role_id = own.role_id
WHERE k.email_key <> '' AND k.user_id > k.primary_user_id
GROUP BY ALL
