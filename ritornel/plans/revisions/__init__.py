"""Referential integrity repair and diffs between catalog versions."""
