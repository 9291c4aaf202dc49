-- Pairs of items that share at least five trays.
WITH trays AS (
    SELECT DISTINCT person_sale_id AS tray, menu_item_id AS item
    FROM person_sales_detail
    WHERE person_sale_id IS NOT NULL AND menu_item_id IS NOT NULL AND sale_count > 0
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS item_trays FROM trays
)
SELECT
    a.item AS item_a,
    b.item AS item_b,
    count(*) AS tray_count,
    tray_count / a.item_trays AS confidence,
    confidence / (b.item_trays / (SELECT count(DISTINCT tray) FROM trays)) AS lift
FROM counted a
JOIN counted b ON a.tray = b.tray AND a.item < b.item
GROUP BY a.item, b.item, a.item_trays, b.item_trays
HAVING tray_count >= 5
