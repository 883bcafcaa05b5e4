"""Load price index releases into tables and track revisions to their values.

A *vintage* is the full history of a series as published in one release. It is valid (*sound* in some
identifiers and status values), and can be loaded, if it is non-empty and has no null or duplicate months.
"""
