"""Ingestion jobs for the raw CSV files that states deliver with varying schemas."""
