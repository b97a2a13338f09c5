"""Reading and writing: Parquet tables, raw semicolon-separated extracts, CSV export."""
