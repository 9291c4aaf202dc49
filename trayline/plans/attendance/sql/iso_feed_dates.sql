-- Each line's date as ISO text.
-- uses: feed_lines
SELECT seq, strftime(att_date, '%Y-%m-%d') AS att_date FROM feed_lines
