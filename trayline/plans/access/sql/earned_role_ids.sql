-- The code of each sync request's role.
-- uses: classify_access_requests
SELECT seq, role_name, role_id FROM classify_access_requests
