-- The role list.
SELECT code_id AS role_id, label AS role FROM code_lists WHERE kind = 'role'
