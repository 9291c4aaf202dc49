-- The id that a sync gives to each unknown e-mail.
-- uses: classify_access_requests
SELECT
    lower(email) AS email_key,
    min(seq) AS first_seq,
    (SELECT coalesce(max(user_id), 0) FROM app_users) + row_number() OVER (ORDER BY min(seq))
        AS user_id
FROM access_requests
JOIN classify_access_requests c USING (seq)
WHERE accepted AND c.user_id IS NULL
GROUP BY email_key
