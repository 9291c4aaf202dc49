-- The bulk sale headers.
SELECT * FROM bulk_sales
