"""Incremental updates to stored tables from the edit logs, avoiding a full reload of the dumps."""
