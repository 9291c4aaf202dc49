-- The extract over all dates and regions.
-- uses: bulk_extract_rows, person_extract_rows
SELECT * FROM bulk_extract_rows UNION ALL SELECT * FROM person_extract_rows
