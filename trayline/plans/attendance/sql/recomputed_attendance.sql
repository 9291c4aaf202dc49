-- Each line's attendance as given and as recomputed.
-- uses: feed_lines
SELECT seq, stored_attendance, membership - round_even(absences, 0)::BIGINT AS attendance
FROM feed_lines
