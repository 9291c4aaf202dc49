-- The countable till lines with their header.
-- uses: countable_till_lines, till_sale_sites
SELECT l.*, buyer_school_id AS school_id, site, sale_date, 'Person' AS entry_method
FROM countable_till_lines l
JOIN till_sale_sites USING (sale_id)
JOIN person_sales ON person_sale_id = l.sale_id
