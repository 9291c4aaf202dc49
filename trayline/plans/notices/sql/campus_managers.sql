-- Each claiming school's campus manager.
-- uses: claiming_schools, campus_candidates
SELECT s.school_name, m.name, m.email
FROM claiming_schools s
LEFT JOIN campus_candidates m ON m.school_name = s.school_name AND m.is_chosen
