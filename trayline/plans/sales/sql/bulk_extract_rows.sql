-- The bulk rows of the extract over all dates.
-- uses: located_bulk_sales, student_bulk_lines
SELECT
    sale_id, campus, site, region, state, sale_date, meal_type, menu_item,
    meal_count AS free_count,
    0::BIGINT AS reduced_count,
    0::BIGINT AS paid_count,
    meal_count AS total_meal_count,
    'Bulk' AS entry_method
FROM located_bulk_sales
JOIN student_bulk_lines ON bulk_sale_id = sale_id
