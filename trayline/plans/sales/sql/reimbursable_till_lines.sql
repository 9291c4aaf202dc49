-- The till lines of reimbursable items.
SELECT person_sale_id, label AS menu_item, sale_count
FROM person_sales_detail
JOIN code_lists ON code_id = menu_item_id AND kind = 'menu_item'
WHERE is_reimbursable = 1
