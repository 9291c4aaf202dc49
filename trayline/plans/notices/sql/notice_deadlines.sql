-- Each school's number of issues and deadline.
-- uses: issue_summaries
SELECT school_name, issue_count, deadline FROM issue_summaries
