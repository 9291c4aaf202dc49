"""The point-of-sale extract of reimbursable student meals and its downstream reports."""
