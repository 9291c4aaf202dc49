-- The issues, numbered within their school.
-- uses: over_claims
SELECT *, row_number() OVER (PARTITION BY school_name ORDER BY seq) AS line_no FROM over_claims
