-- The sales file with ISO dates. Empty cells read back as null.
-- uses: cleaned_claims
SELECT
    seq,
    nullif(campus, '') AS campus,
    nullif(site, '') AS site,
    c.region,
    strftime(c.sale_date, '%Y-%m-%d') AS sale_date,
    c.meal_type,
    c.total_meal_count
FROM meal_claims
JOIN cleaned_claims c USING (seq)
