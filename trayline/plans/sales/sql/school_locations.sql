-- The schools whose region and state exist.
SELECT s.school_id, s.campus, r.label AS region, st.label AS state
FROM schools s
JOIN code_lists r ON r.code_id = s.region_id AND r.kind = 'region'
JOIN code_lists st ON st.code_id = r.state_id AND st.kind = 'state'
