"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``documents`` defines the conventions shared by
all text operators, and ``queries`` runs each operator on a folder of tables.
"""
