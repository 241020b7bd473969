"""Data sources: the eight extracts, as CSV or Parquet, and uploaded files."""
