-- Sales and meals at every depth of the organisation.
-- uses: whole_extract
SELECT
    (4 - grouping(state) - grouping(region) - grouping(campus) - grouping(site))::INT AS depth,
    state, region, campus, site,
    count(DISTINCT (entry_method, sale_id)) AS sale_count,
    coalesce(sum(COLUMNS('_count$')), 0)::BIGINT
FROM whole_extract
GROUP BY ROLLUP (state, region, campus, site)
