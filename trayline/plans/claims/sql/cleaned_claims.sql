-- The lines of the sales file with a school name and a real date.
-- uses: readable_dates
SELECT
    seq,
    nullif(campus, '') || ' ' || nullif(site, '') AS school_name,
    nullif(region, '') AS region,
    day AS sale_date,
    nullif(meal_type, '') AS meal_type,
    total_meal_count
FROM meal_claims
LEFT JOIN readable_dates ON date_text = meal_claims.sale_date
