-- The reportable bulk sales with their location.
-- uses: labelled_bulk_sales, school_locations
SELECT * FROM labelled_bulk_sales JOIN school_locations USING (school_id)
