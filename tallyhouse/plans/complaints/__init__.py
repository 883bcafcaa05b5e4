"""Bias-crime complaints: ingesting CSV exports, cleaning, profiling and reporting."""
