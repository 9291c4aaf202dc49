-- The exception register after its two loads.
SELECT
    row_number() OVER (ORDER BY requested_at >= '2024-04-15', seq) AS exception_id,
    email,
    role_id,
    expiration_date
FROM access_requests
WHERE request_type = 'exception' AND role_id IS NOT NULL AND length(email) <= 100
