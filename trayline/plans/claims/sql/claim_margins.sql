-- How far each matched claim lies above attendance.
-- uses: matched_claims
SELECT seq, total_meal_count - attendance AS meals_over FROM matched_claims
