-- The stored users under a requested e-mail.
SELECT * FROM app_users WHERE lower(email) IN (SELECT lower(email) FROM access_requests)
