-- The extract for the default period and region.
-- uses: sales_extract
SELECT * FROM sales_extract WHERE region ILIKE 'NVAL'
