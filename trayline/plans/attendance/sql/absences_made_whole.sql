-- Each line's absences as a whole number.
-- uses: feed_lines
SELECT seq, absences, round_even(absences, 0)::BIGINT AS whole_absences FROM feed_lines
