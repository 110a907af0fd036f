"""Test data and row-by-row reference implementations used to verify results."""
