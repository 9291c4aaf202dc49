-- The control totals of an audit run.
-- uses: consolidate_attendance, over_claims, addressed_notices
SELECT 'sales_loaded' AS metric, count(*) AS row_count FROM meal_claims
UNION ALL
SELECT 'contacts_loaded', count(*) FROM contacts
UNION ALL
SELECT format('feed_{}_loaded', feed), count(seq)
FROM range(1, 6) numbers (feed) LEFT JOIN attendance_feeds USING (feed)
GROUP BY feed
UNION ALL
SELECT 'attendance_consolidated', count(*) FROM consolidate_attendance
UNION ALL
SELECT 'issues', count(*) FROM over_claims
UNION ALL
SELECT 'schools_with_issues', count(DISTINCT school_name) FROM over_claims
UNION ALL
SELECT 'notices', count(*) FROM addressed_notices
UNION ALL
SELECT 'schools_without_contact', count(DISTINCT school_name)
FROM over_claims ANTI JOIN addressed_notices USING (school_name)
