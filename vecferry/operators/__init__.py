"""Batch jobs over the export: profiles, layout, indexes, sync and migration."""
