-- The bulk sales of the default region.
SELECT b.*
FROM bulk_sales b
JOIN schools s USING (school_id)
JOIN code_lists r ON r.code_id = s.region_id AND r.kind = 'region'
WHERE r.label ILIKE 'NVAL'
