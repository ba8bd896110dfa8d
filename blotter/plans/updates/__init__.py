"""Idempotent jobs that update stored tables and are safe to interrupt or rerun at any point."""
