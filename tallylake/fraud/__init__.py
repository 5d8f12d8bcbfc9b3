"""Fraud rules, rule evaluation, pattern detection and network analysis for investigators."""
