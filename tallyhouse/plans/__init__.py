"""Batch jobs, organized as one package per subject area.

In each package, ``queries`` binds the jobs to a directory of input datasets, and ``sql`` holds the equivalent
DuckDB queries that the tests use as a reference. The other modules operate on DataFrames and warehouses.
"""
