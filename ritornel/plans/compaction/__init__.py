"""Compact the small files that repeated appends create in a store."""
