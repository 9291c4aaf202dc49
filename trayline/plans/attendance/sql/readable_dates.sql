-- Each date text of the feeds and the sales file that has an accepted form, with its date.
WITH texts AS (
    SELECT att_date AS date_text FROM attendance_feeds
    UNION
    SELECT sale_date FROM meal_claims
),
parsed AS (
    SELECT
        date_text,
        try_strptime(
            trim(date_text, ' '),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M']
        )::DATE AS day
    FROM texts
    WHERE regexp_full_match(
        trim(date_text, ' '),
        '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?'
    )
)
SELECT date_text, day FROM parsed WHERE day >= DATE '0001-01-01'
