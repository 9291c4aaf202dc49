-- Sale lines by the first reason for which the extract leaves them out.
-- uses: school_locations, student_prices
WITH lines AS (
    SELECT
        'Bulk' AS entry_method, posted_at, transaction_date AS sale_date, school_id,
        NULL AS grade_id, meal_type_id, menu_item_id, price_type_id, meal_count
    FROM bulk_summary_sales
    LEFT JOIN bulk_sales USING (bulk_sale_id)
    UNION ALL
    SELECT
        'Person', posted_at, sale_date, buyer_school_id,
        buyer_grade_id, meal_type_id, menu_item_id, price_type_id, sale_count
    FROM person_sales_detail
    LEFT JOIN person_sales USING (person_sale_id)
)
SELECT
    entry_method,
    CASE
        WHEN posted_at IS NULL THEN 'no_header'
        WHEN sale_date IS NULL THEN 'no_date'
        WHEN place.school_id IS NULL THEN 'no_location'
        WHEN entry_method = 'Person' AND grade.code_id IS NULL THEN 'no_grade'
        WHEN meal.code_id IS NULL THEN 'no_meal_type'
        WHEN item.code_id IS NULL THEN 'no_menu_item'
        WHEN item.is_reimbursable IS DISTINCT FROM 1 THEN 'not_reimbursable'
        WHEN price.price_type_id IS NULL THEN 'not_student'
        WHEN entry_method = 'Person' AND coalesce(meal_count, -1) = -1 THEN 'void'
        ELSE 'counted'
    END AS reason,
    count(*) AS line_count,
    coalesce(sum(meal_count), 0)::BIGINT AS meals
FROM lines l
LEFT JOIN school_locations place ON place.school_id = l.school_id
LEFT JOIN student_prices price ON price.price_type_id = l.price_type_id
LEFT JOIN code_lists grade ON grade.code_id = l.grade_id AND grade.kind = 'grade'
LEFT JOIN code_lists meal ON meal.code_id = l.meal_type_id AND meal.kind = 'meal_type'
LEFT JOIN code_lists item ON item.code_id = l.menu_item_id AND item.kind = 'menu_item'
GROUP BY ALL
