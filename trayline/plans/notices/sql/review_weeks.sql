-- Each school's review week.
-- uses: issue_summaries
SELECT school_name, week_start, week_end FROM issue_summaries
