-- Runs of at least two audited days with an issue.
-- uses: audited_claims
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY school_name ORDER BY sale_date) AS day_no
    FROM audited_claims
),
bad AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY school_name ORDER BY sale_date) AS run
    FROM numbered
    WHERE status = 'over'
)
SELECT
    school_name,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    count(DISTINCT sale_date) AS day_count,
    count(*) AS issue_count,
    sum(total_meal_count - attendance)::BIGINT AS meals_over
FROM bad
GROUP BY school_name, run
HAVING day_count >= 2
