-- Attended school days without a claim.
-- uses: cleaned_claims, school_day_attendance
SELECT
    school_name,
    att_date,
    attendance,
    EXISTS (SELECT 1 FROM cleaned_claims c WHERE c.school_name = a.school_name) AS ever_claims
FROM school_day_attendance a
WHERE attendance > 0 AND NOT EXISTS (
    SELECT 1 FROM cleaned_claims c WHERE c.school_name = a.school_name AND c.sale_date = a.att_date
)
