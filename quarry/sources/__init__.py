"""Readers for the raw analysis tables."""

from quarry.sources.tables import read_delimited, read_table

__all__ = ["read_delimited", "read_table"]
