"""Writers for tables, sorted text and reports."""
