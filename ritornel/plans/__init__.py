"""Batch pipelines, with one package per domain.

In each package, ``jobs`` reads from a store, applies the plans and publishes the results;
``queries`` runs a plan or job on a directory of Parquet tables with its standard arguments; and
``sql`` holds reference queries for cross-checking. The remaining modules are the plans:
transformations that take and return DataFrames.
"""
