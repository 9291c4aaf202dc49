-- The bulk lines at student prices.
-- uses: student_prices
SELECT * FROM bulk_summary_sales SEMI JOIN student_prices USING (price_type_id)
