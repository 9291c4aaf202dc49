-- The notices without their bodies.
-- uses: issue_summaries, campus_managers, region_heads
SELECT
    s.*,
    coalesce(m.name, r.name) AS to_name,
    coalesce(m.email, r.email) AS to_email,
    r.name AS cc_name,
    r.email AS cc_email
FROM issue_summaries s
JOIN campus_managers m USING (school_name)
LEFT JOIN region_heads r USING (region)
WHERE to_name IS NOT NULL
