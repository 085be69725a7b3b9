"""Ritornel: Spark jobs that build a music catalog from streaming services and report on it."""

from ritornel.catalog import Catalog
from ritornel.session import build_session
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store

__all__ = ["Catalog", "Store", "build_session", "open_catalog"]
