-- The contacts whose title makes them a campus or a regional manager.
SELECT
    seq,
    nullif(name, '') AS name,
    nullif(email, '') AS email,
    nullif(campus, '') AS campus,
    nullif(region, '') AS region,
    title_phrase
FROM contacts
JOIN (VALUES ('Cafeteria Manager'), ('Regional Manager')) phrases (title_phrase)
    ON contains(job_title, title_phrase)
