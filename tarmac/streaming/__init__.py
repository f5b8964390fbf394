"""Structured Streaming versions of the jobs.

Every job reads a folder of landing files as a file stream (oldest files first), runs with
an available-now trigger and a checkpoint location, and can be stopped and restarted at
any point: the file source's log records which files were consumed, state stores keep
running aggregates, and sinks are exactly-once (the Parquet file sink, or versioned
tables written per batch id, so a replayed batch overwrites its own version).
"""
