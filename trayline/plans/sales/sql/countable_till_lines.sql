-- The till lines that count if their sale does.
-- uses: rung_up_till_lines, student_prices
SELECT
    d.person_sale_id AS sale_id,
    meal.label AS meal_type,
    item.label AS menu_item,
    if(d.is_meal = 1, d.sale_count, 0) AS free_count,
    if(d.is_meal = 2, d.sale_count, 0) AS reduced_count,
    if(d.is_meal = 3, d.sale_count, 0) AS paid_count,
    d.sale_count AS total_meal_count
FROM rung_up_till_lines d
SEMI JOIN student_prices USING (price_type_id)
JOIN code_lists meal ON meal.code_id = d.meal_type_id AND meal.kind = 'meal_type'
JOIN code_lists item ON item.code_id = d.menu_item_id AND item.kind = 'menu_item'
WHERE item.is_reimbursable = 1
