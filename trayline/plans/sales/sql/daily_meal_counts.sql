-- Meals per site, day and meal type.
-- uses: whole_extract
SELECT
    campus, site, region, state, sale_date, meal_type,
    coalesce(sum(COLUMNS('_count$')), 0)::BIGINT,
    coalesce(sum(e.total_meal_count) FILTER (entry_method = 'Bulk'), 0)::BIGINT AS bulk_count,
    coalesce(sum(e.total_meal_count) FILTER (entry_method = 'Person'), 0)::BIGINT AS person_count
FROM whole_extract e
GROUP BY ALL
