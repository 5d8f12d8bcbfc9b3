"""Structured Streaming jobs that keep alerts, totals and tables up to date."""
