-- Each feed line with each rule that it breaks.
-- uses: feed_lines
SELECT seq, feed, rule_name
FROM (
    SELECT
        seq,
        feed,
        coalesce(trim(school_name, ' '), '') = '' AS no_name,
        att_date IS NULL AS bad_date,
        isodow(att_date) IN (6, 7) AS weekend,
        membership IS NULL OR absences IS NULL AS missing_count,
        membership < 0 OR absences < 0 AS negative_count,
        absences > membership AS absences_above_membership,
        stored_attendance <> membership - round_even(absences, 0) AS stored_mismatch
    FROM feed_lines
) UNPIVOT (
    broken FOR rule_name IN (
        no_name, bad_date, weekend, missing_count, negative_count, absences_above_membership,
        stored_mismatch
    )
)
WHERE broken
