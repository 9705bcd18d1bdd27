"""Persisted indexes that let an incremental refresh read only the data affected by a change."""

from labtally.indexes.shelves import shelve_values
from labtally.indexes.texts import index_texts

__all__ = ["index_texts", "shelve_values"]
