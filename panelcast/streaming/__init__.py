"""Incremental versions of the weekly aggregations over delivered feed files."""
