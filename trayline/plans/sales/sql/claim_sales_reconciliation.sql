-- School meals on which claims and point of sale disagree.
-- uses: served_meals, cleaned_claims
WITH claims AS (
    SELECT school_name, sale_date, meal_type, coalesce(sum(total_meal_count), 0)::BIGINT AS claimed
    FROM cleaned_claims
    GROUP BY ALL
)
SELECT
    school_name, sale_date, meal_type, claimed, total_meal_count AS served,
    coalesce(claimed, 0) - coalesce(served, 0) AS difference,
    CASE
        WHEN served IS NULL THEN 'claim_only'
        WHEN claimed IS NULL THEN 'sales_only'
        ELSE 'differs'
    END AS finding
FROM claims
FULL JOIN served_meals USING (school_name, sale_date, meal_type)
WHERE school_name IS NOT NULL AND sale_date IS NOT NULL AND meal_type IS NOT NULL
    AND claimed IS DISTINCT FROM served
