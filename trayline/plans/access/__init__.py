"""User access: syncing accounts and roles with job titles, and access reviews."""
