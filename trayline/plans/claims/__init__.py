"""Clean meal claims, audit them against attendance, and analyse the findings."""
