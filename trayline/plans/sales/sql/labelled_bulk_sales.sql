-- The dated bulk sales of reimbursable items, with their labels.
SELECT
    b.bulk_sale_id AS sale_id,
    b.school_id,
    CASE upper(left(item.label, 2))
        WHEN 'AC' THEN 'Academy'
        WHEN 'CP' THEN 'College Preparatory'
        ELSE 'Unknown'
    END AS site,
    b.transaction_date AS sale_date,
    meal.label AS meal_type,
    item.label AS menu_item
FROM bulk_sales b
JOIN code_lists meal ON meal.code_id = b.meal_type_id AND meal.kind = 'meal_type'
JOIN code_lists item ON item.code_id = b.menu_item_id AND item.kind = 'menu_item'
WHERE item.is_reimbursable = 1 AND b.transaction_date IS NOT NULL
