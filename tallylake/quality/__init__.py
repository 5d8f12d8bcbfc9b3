"""Data-quality checks and reports for every layer."""
