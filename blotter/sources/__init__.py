"""Readers and writers for input tables, intermediate files and persisted state."""
