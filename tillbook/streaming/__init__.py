"""Structured Streaming versions of the jobs, for continuously arriving Parquet files.

Each query checkpoints under its own output directory and resumes from that checkpoint on restart,
without data loss or duplicates.
"""
