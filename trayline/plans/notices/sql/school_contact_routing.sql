-- Whom to address and copy for each claiming school.
-- uses: claiming_schools, campus_candidates, region_heads
SELECT
    s.school_name,
    s.region,
    CASE
        WHEN m.seq IS NOT NULL AND r.seq IS NOT NULL THEN 'both'
        WHEN m.seq IS NOT NULL THEN 'campus'
        WHEN r.seq IS NOT NULL THEN 'regional'
        ELSE 'none'
    END AS routing,
    coalesce(m.name, r.name) AS to_name,
    coalesce(m.email, r.email) AS to_email,
    r.name AS cc_name,
    r.email AS cc_email
FROM claiming_schools s
LEFT JOIN campus_candidates m ON m.school_name = s.school_name AND m.is_chosen
LEFT JOIN region_heads r ON r.region = s.region
