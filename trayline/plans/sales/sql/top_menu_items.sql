-- The five most served items of each region and meal.
-- uses: whole_extract
WITH items AS (
    SELECT region, meal_type, menu_item, sum(total_meal_count)::BIGINT AS meals
    FROM whole_extract
    WHERE region IS NOT NULL AND meal_type IS NOT NULL AND menu_item IS NOT NULL
    GROUP BY ALL
    HAVING meals > 0
)
SELECT
    region,
    meal_type,
    (row_number() OVER (menu ORDER BY meals DESC, menu_item))::INT AS item_rank,
    menu_item,
    meals,
    meals / sum(meals) OVER menu AS share
FROM items
WINDOW menu AS (PARTITION BY region, meal_type)
QUALIFY item_rank <= 5
