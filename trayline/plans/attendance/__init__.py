"""Consolidation of school attendance feeds into one authoritative record per school and day."""
