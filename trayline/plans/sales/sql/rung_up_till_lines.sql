-- The till lines that have a count and are not void.
SELECT * FROM person_sales_detail WHERE sale_count <> -1
