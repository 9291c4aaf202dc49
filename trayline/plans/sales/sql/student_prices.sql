-- The price types for students.
SELECT code_id AS price_type_id FROM code_lists WHERE kind = 'price_type' AND label ILIKE 'student'
