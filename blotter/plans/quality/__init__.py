"""Data quality checks and lightweight profiling for the district extracts."""
