-- Each claiming school's regional manager.
-- uses: claiming_schools, region_heads
SELECT school_name, region, name, email FROM claiming_schools LEFT JOIN region_heads USING (region)
