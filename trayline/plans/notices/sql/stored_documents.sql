-- Each notice's document lists all its school's issues.
-- uses: addressed_notices
SELECT school_name, document_name, issue_count AS listed_issues FROM addressed_notices
