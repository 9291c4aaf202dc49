-- The claims that could be tested.
-- uses: claim_audit_status
SELECT * FROM claim_audit_status WHERE status IN ('over', 'within')
