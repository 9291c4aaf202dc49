-- The extract summed per school name, day and meal type.
-- uses: whole_extract
SELECT
    campus || ' ' || site AS school_name,
    sale_date,
    meal_type,
    coalesce(sum(COLUMNS('_count$')), 0)::BIGINT
FROM whole_extract
WHERE campus IS NOT NULL
GROUP BY ALL
