-- The assignments of the users under a requested e-mail.
-- uses: requested_users
SELECT email, user_id, role_assignment_id, role_id
FROM requested_users
JOIN role_assignments USING (user_id)
