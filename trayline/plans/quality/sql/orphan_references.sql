-- Rows, nulls and orphans per foreign key.
WITH uses (table_name, column_name, id, target) AS (
    SELECT 'schools', 'region_id', region_id, 'region' FROM schools
    UNION ALL SELECT 'bulk_sales', 'school_id', school_id, 'schools' FROM bulk_sales
    UNION ALL SELECT 'bulk_sales', 'meal_type_id', meal_type_id, 'meal_type' FROM bulk_sales
    UNION ALL SELECT 'bulk_sales', 'menu_item_id', menu_item_id, 'menu_item' FROM bulk_sales
    UNION ALL SELECT 'bulk_summary_sales', 'bulk_sale_id', bulk_sale_id, 'bulk_sales'
    FROM bulk_summary_sales
    UNION ALL SELECT 'bulk_summary_sales', 'price_type_id', price_type_id, 'price_type'
    FROM bulk_summary_sales
    UNION ALL SELECT 'person_sales', 'buyer_school_id', buyer_school_id, 'schools' FROM person_sales
    UNION ALL SELECT 'person_sales', 'buyer_grade_id', buyer_grade_id, 'grade' FROM person_sales
    UNION ALL SELECT 'person_sales_detail', 'person_sale_id', person_sale_id, 'person_sales'
    FROM person_sales_detail
    UNION ALL SELECT 'person_sales_detail', 'meal_type_id', meal_type_id, 'meal_type'
    FROM person_sales_detail
    UNION ALL SELECT 'person_sales_detail', 'menu_item_id', menu_item_id, 'menu_item'
    FROM person_sales_detail
    UNION ALL SELECT 'person_sales_detail', 'price_type_id', price_type_id, 'price_type'
    FROM person_sales_detail
    UNION ALL SELECT 'role_assignments', 'role_id', role_id, 'role' FROM role_assignments
    UNION ALL SELECT 'role_assignments', 'user_id', user_id, 'app_users' FROM role_assignments
),
targets (target, id) AS (
    SELECT kind, code_id FROM code_lists
    UNION ALL SELECT 'schools', school_id FROM schools
    UNION ALL SELECT 'bulk_sales', bulk_sale_id FROM bulk_sales
    UNION ALL SELECT 'person_sales', person_sale_id FROM person_sales
    UNION ALL SELECT 'app_users', user_id FROM app_users
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(u.id) AS null_count,
    count(u.id) FILTER (t.id IS NULL) AS orphan_count,
    count(DISTINCT u.id) FILTER (t.id IS NULL) AS orphan_ids
FROM uses u
LEFT JOIN targets t ON t.target = u.target AND t.id = u.id
GROUP BY table_name, column_name
