"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in an input folder.

Each call processes all available data and returns; the next call resumes from the checkpoint.
No watermarks are used, because late data must never be dropped.
"""
