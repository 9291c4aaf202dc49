-- The bulk sales of the default reporting period.
SELECT * FROM bulk_sales WHERE transaction_date BETWEEN DATE '2024-04-17' AND DATE '2024-04-19'
