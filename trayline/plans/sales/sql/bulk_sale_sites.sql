-- The site of each reportable bulk sale.
-- uses: labelled_bulk_sales
SELECT sale_id, menu_item, site FROM labelled_bulk_sales
