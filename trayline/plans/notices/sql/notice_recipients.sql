-- Who is addressed and copied on each notice.
-- uses: addressed_notices
SELECT school_name, to_name, to_email, cc_name, cc_email FROM addressed_notices
