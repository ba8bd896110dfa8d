"""Standalone jobs for each step of the yearly pipeline.

Use them to inspect intermediate results when a published number looks wrong.
"""
