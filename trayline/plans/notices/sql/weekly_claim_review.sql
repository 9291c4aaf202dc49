-- One routed heading per school and calendar week.
-- uses: over_claims, campus_managers, region_heads
WITH weeks AS (
    SELECT
        school_name,
        date_trunc('week', sale_date)::DATE AS week_monday,
        first(region ORDER BY seq) AS region,
        first(sale_date ORDER BY seq) AS week_start,
        count(*) AS issue_count,
        sum(i.meals_over)::BIGINT AS meals_over,
        string_agg(concat(sale_date, ' ', meal_type, ' +', i.meals_over), '; ' ORDER BY seq)
            AS issue_list
    FROM over_claims i
    GROUP BY school_name, week_monday
)
SELECT
    school_name,
    week_monday,
    region,
    week_start,
    format('Weekly Claim Review {} ({} to {})', school_name, week_start, week_start + 6) AS subject,
    coalesce(m.email, r.email) AS to_email,
    r.email AS cc_email,
    issue_count,
    meals_over,
    issue_list
FROM weeks
JOIN campus_managers m USING (school_name)
LEFT JOIN region_heads r USING (region)
