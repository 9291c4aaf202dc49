-- Each school with issues, with its review week, totals and labels.
-- uses: over_claims
SELECT
    school_name,
    first(region ORDER BY seq) AS region,
    first(sale_date ORDER BY seq) AS week_start,
    week_start + 6 AS week_end,
    DATE '2024-06-23' AS deadline,
    count(*) AS issue_count,
    sum(meals_over)::BIGINT AS meals_over,
    format('Weekly Claim Review {} ({} to {})', school_name, week_start, week_end) AS subject,
    format('email_preview_{}_{}.html', school_name, week_start) AS document_name
FROM over_claims
GROUP BY school_name
