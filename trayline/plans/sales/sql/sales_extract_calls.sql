-- The outcome of each of the acceptance calls.
-- uses: whole_extract
WITH calls (call_no, region, first_day, last_day) AS (
    VALUES
        (1, 'NVAL', DATE '2024-04-17', DATE '2024-04-19'),
        (2, NULL, DATE '2024-04-17', DATE '2024-04-19'),
        (3, NULL, DATE '2024-04-17', NULL),
        (4, NULL, DATE '2024-04-19', DATE '2024-04-17')
)
SELECT
    call_no,
    if(first_day IS NULL OR last_day IS NULL, 'rejected', 'ok') AS status,
    if(status = 'ok', NULL, 'Both StartDate and EndDate are required') AS message,
    if(status = 'ok', count(e.entry_method), NULL) AS row_count,
    if(status = 'ok', coalesce(sum(e.total_meal_count), 0), NULL)::BIGINT AS total_meal_count
FROM calls c
LEFT JOIN whole_extract e
    ON e.sale_date BETWEEN first_day AND last_day
    AND (c.region IS NULL OR lower(c.region) = lower(e.region))
GROUP BY call_no, first_day, last_day
