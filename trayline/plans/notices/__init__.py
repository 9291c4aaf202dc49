"""Claim review notices: recipient routing, rendering and the end-to-end audit job."""
