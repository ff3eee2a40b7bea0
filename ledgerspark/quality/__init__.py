"""Data quality checks that detect invalid or inconsistent data before it affects a report."""
