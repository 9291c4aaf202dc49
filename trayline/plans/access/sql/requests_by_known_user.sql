-- Whether each accepted sync request is for a stored user.
-- uses: classify_access_requests
SELECT seq, user_id, user_id IS NOT NULL AS is_known FROM classify_access_requests WHERE accepted
