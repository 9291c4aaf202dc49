-- The issues.
-- uses: claims_above_attendance
SELECT *, total_meal_count - attendance AS meals_over FROM claims_above_attendance
