-- The school of each claim.
-- uses: cleaned_claims
SELECT seq, school_name FROM cleaned_claims
