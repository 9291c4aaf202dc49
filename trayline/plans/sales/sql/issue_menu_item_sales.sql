-- The extract's totals on each campus day that has an issue.
-- uses: over_claims, whole_extract
WITH issues AS (
    SELECT DISTINCT c.campus, c.site, o.sale_date, o.meal_type
    FROM over_claims o
    JOIN meal_claims c USING (seq)
)
SELECT
    d.campus,
    d.sale_date,
    e.site,
    e.meal_type,
    e.menu_item,
    coalesce(sum(free_count), 0)::BIGINT AS free_count,
    coalesce(sum(reduced_count), 0)::BIGINT AS reduced_count,
    coalesce(sum(paid_count), 0)::BIGINT AS paid_count,
    coalesce(sum(total_meal_count), 0)::BIGINT AS total_meal_count,
    bool_or(e.site IS NULL OR i.site IS NOT NULL) AS questioned
FROM (SELECT DISTINCT campus, sale_date FROM issues) d
LEFT JOIN whole_extract e ON e.campus = d.campus AND e.sale_date = d.sale_date
LEFT JOIN issues i
    ON i.campus = e.campus
    AND i.sale_date = e.sale_date
    AND i.site = e.site
    AND i.meal_type IS NOT DISTINCT FROM e.meal_type
GROUP BY ALL
