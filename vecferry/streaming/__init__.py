"""Structured Streaming jobs over the export as it arrives."""
