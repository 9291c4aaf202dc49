-- The matched claims that are over.
-- uses: matched_claims
SELECT * FROM matched_claims WHERE total_meal_count > attendance
