-- Each school's subject line and document name.
-- uses: issue_summaries
SELECT school_name, subject, document_name FROM issue_summaries
