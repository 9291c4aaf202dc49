-- Each menu item's appeal after ten alternating passes.
-- uses: bulk_extract_rows
WITH RECURSIVE services AS (
    SELECT [campus, site, meal_type] AS series, menu_item, sale_date, sum(total_meal_count) AS meals
    FROM bulk_extract_rows
    WHERE total_meal_count > 0
        AND campus IS NOT NULL AND meal_type IS NOT NULL AND menu_item IS NOT NULL
    GROUP BY ALL
),
passes (pass, menu_item, appeal) AS (
    SELECT DISTINCT 0, menu_item, 1::DOUBLE FROM services
    UNION ALL
    SELECT pass + 1, menu_item, sum(meals) / sum(base)
    FROM (
        SELECT
            pass, menu_item, meals,
            sum(meals) OVER (PARTITION BY series) / sum(appeal) OVER (PARTITION BY series) AS base
        FROM services
        JOIN passes USING (menu_item)
        WHERE pass < 10
    )
    GROUP BY pass, menu_item
)
SELECT menu_item, count(*) AS observation_count, sum(meals)::BIGINT AS meals, appeal
FROM services
JOIN passes USING (menu_item)
WHERE pass = 10
GROUP BY menu_item, appeal
