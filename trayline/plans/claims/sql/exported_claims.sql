-- Writing the claims as text and reading them back changes nothing.
-- uses: cleaned_claims
SELECT * FROM cleaned_claims
