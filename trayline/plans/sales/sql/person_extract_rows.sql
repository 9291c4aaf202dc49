-- The person rows of the extract over all dates.
-- uses: till_lines_with_sale, school_locations
SELECT
    sale_id, campus, site, region, state, sale_date, meal_type, menu_item,
    sum(COLUMNS('_count$'))::BIGINT,
    entry_method
FROM till_lines_with_sale
JOIN school_locations USING (school_id)
GROUP BY ALL
