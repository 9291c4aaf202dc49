-- The regions of each week, ranked by issue rate.
-- uses: claim_audit_status
WITH weeks AS (
    SELECT
        region,
        date_trunc('week', sale_date)::DATE AS week_monday,
        count(*) AS claim_count,
        count(*) FILTER (status IN ('over', 'within')) AS audited_count,
        count(*) FILTER (status = 'over') AS issue_count,
        count(DISTINCT school_name) FILTER (status = 'over') AS schools_with_issues,
        sum(if(status = 'over', total_meal_count - attendance, 0))::BIGINT AS meals_over,
        issue_count / nullif(audited_count, 0) AS issue_rate
    FROM claim_audit_status
    WHERE region IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY region, week_monday
)
SELECT
    *,
    CASE WHEN issue_rate IS NOT NULL THEN (
        SELECT 1 + count(*) FROM weeks worse
        WHERE worse.week_monday = w.week_monday AND worse.issue_rate > w.issue_rate
    ) END::INT AS week_rank
FROM weeks w
