-- The first regional manager of each region.
-- uses: listed_managers
SELECT region, seq, name, email
FROM listed_managers
WHERE title_phrase = 'Regional Manager'
QUALIFY row_number() OVER (PARTITION BY region ORDER BY seq) = 1
