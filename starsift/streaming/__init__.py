"""Structured Streaming jobs that read from Parquet file sources.

Each job stores its table and checkpoint under `output`. By default, it processes all new files,
stops and returns the table. See `Schedule` to keep a job running indefinitely.
"""
