-- Arrival lags per table and week of serving days.
-- uses: readable_dates
WITH arrivals (source_table, served, arrived) AS (
    SELECT 'meal_claims', day, received_at::DATE
    FROM meal_claims JOIN readable_dates ON date_text = sale_date
    UNION ALL
    SELECT 'attendance_feeds', day, received_at::DATE
    FROM attendance_feeds JOIN readable_dates ON date_text = att_date
    UNION ALL
    SELECT 'bulk_sales', transaction_date, posted_at::DATE FROM bulk_sales
    UNION ALL
    SELECT 'person_sales', sale_date, posted_at::DATE FROM person_sales
)
SELECT
    source_table,
    date_trunc('week', served)::DATE AS week_monday,
    count(*) AS row_count,
    count(*) FILTER (date_trunc('week', arrived) > served) AS after_week_count,
    list_sort(list(arrived - served))[(99 * count(*) + 99) // 100]::INT AS p99_lag,
    max(arrived - served)::INT AS max_lag
FROM arrivals
WHERE served IS NOT NULL
GROUP BY source_table, week_monday
