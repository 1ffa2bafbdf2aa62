"""Readers and writers: Parquet history, broker records and experiment documents."""
