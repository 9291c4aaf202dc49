-- Each claiming school with the region of its first claim.
-- uses: cleaned_claims
SELECT school_name, first(region ORDER BY seq) AS region
FROM cleaned_claims
WHERE school_name IS NOT NULL
GROUP BY school_name
