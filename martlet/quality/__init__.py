"""Data quality checks that profile extracts and report data a load drops or leaves unmatched."""
