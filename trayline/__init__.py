"""Claim audits, meal reports and access provisioning for school meal programmes, on Spark."""

__version__ = "0.1.0"
