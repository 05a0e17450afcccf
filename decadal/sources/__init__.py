"""Readers for tables, layouts, archives and raw lines."""
