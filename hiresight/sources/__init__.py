"""Readers for the package's input tables."""

from hiresight.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
