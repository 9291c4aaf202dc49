-- The meals of each person sale by price category.
-- uses: countable_till_lines
SELECT sale_id, sum(COLUMNS('_count$'))::BIGINT FROM countable_till_lines GROUP BY sale_id
