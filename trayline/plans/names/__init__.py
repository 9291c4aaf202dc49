"""School name resolution: finding typos that break the join between claims and attendance."""
