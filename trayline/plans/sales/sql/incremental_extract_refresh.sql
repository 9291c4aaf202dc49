-- What three monthly loads leave in the stored extract.
-- uses: whole_extract
WITH postings AS (
    SELECT 'Bulk' AS entry_method, bulk_sale_id AS sale_id, posted_at FROM bulk_sales
    UNION ALL
    SELECT 'Person', person_sale_id, posted_at FROM person_sales
)
SELECT
    sale_date,
    entry_method,
    count(*) AS row_count,
    coalesce(sum(total_meal_count), 0)::BIGINT AS total_meal_count,
    count(DISTINCT (posted_at < '2024-04-01', posted_at < '2024-05-01')) AS load_count
FROM whole_extract
JOIN postings USING (entry_method, sale_id)
GROUP BY sale_date, entry_method
