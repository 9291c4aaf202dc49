-- The site of each dated person sale whose grade exists.
SELECT
    person_sale_id AS sale_id,
    CASE
        WHEN regexp_full_match(label, '[Kk1-5]') THEN 'Academy'
        WHEN regexp_full_match(label, '[6-9]|1[0-2]') THEN 'College Preparatory'
        ELSE 'Unknown'
    END AS site
FROM person_sales
JOIN code_lists ON code_id = buyer_grade_id AND kind = 'grade'
WHERE sale_date IS NOT NULL
