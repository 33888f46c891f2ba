"""Data quality checks that report issues in the source tables without modifying them."""
