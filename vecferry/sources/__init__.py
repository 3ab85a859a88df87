"""Readers for the source export and the target warehouse layout."""

from vecferry.sources.export import Export, SCHEMAS

__all__ = ["Export", "SCHEMAS"]
