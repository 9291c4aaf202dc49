-- Each claiming school with every cafeteria manager whose campus occurs in its name.
-- uses: claiming_schools, listed_managers
SELECT
    s.school_name, m.seq, m.name, m.email, m.campus,
    m.seq = min(m.seq) OVER (PARTITION BY s.school_name) AS is_chosen
FROM claiming_schools s
JOIN listed_managers m ON contains(lower(s.school_name), lower(m.campus))
WHERE m.title_phrase = 'Cafeteria Manager'
