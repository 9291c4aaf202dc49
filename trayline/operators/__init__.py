"""Generic DataFrame operators with no meal-specific logic.

Each operator returns exact, complete results and keeps work distributed across the cluster even
when keys are heavily skewed.
"""
