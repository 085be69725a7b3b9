"""Structured Streaming jobs that incrementally update stored tables as files land.

Data can arrive arbitrarily late, so no job uses a watermark or drops late rows. Per-track and
per-series state is kept in the stored table itself, as aggregates that each batch is merged into.
Unlike operator state, these aggregates are combined before the shuffle and use no executor memory
between batches. Each batch appends only the rows it changes, and the stream compacts the folders
that accumulate.
"""
