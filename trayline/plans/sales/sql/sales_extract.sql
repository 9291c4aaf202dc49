-- The extract for the default reporting period.
-- uses: whole_extract
SELECT * FROM whole_extract WHERE sale_date BETWEEN DATE '2024-04-17' AND DATE '2024-04-19'
