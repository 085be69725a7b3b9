"""Trends over time, comparisons between groups, and summaries of all readings."""
