"""Readers for tables and landed responses, and the versioned store that jobs publish to."""
