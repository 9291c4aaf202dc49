-- The role that each sync request's title earns.
-- uses: classify_access_requests
SELECT seq, job_title, role_name FROM access_requests JOIN classify_access_requests USING (seq)
