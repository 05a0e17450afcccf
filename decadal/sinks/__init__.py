"""Writers for tables and reports."""
