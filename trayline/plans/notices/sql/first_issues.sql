-- The region and date of each school's first issue.
-- uses: issue_summaries
SELECT school_name, region, week_start FROM issue_summaries
