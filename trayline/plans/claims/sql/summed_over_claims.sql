-- School meals whose claims together are over.
-- uses: audited_claims
SELECT
    school_name,
    sale_date,
    meal_type,
    count(*) AS line_count,
    sum(total_meal_count)::BIGINT AS claimed,
    attendance,
    claimed - attendance AS meals_over,
    NOT bool_or(status = 'over') AS hidden
FROM audited_claims
GROUP BY school_name, sale_date, meal_type, attendance
HAVING claimed > attendance
