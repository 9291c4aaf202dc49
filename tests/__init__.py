"""Tests for the trayline library."""
