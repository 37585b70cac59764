"""Structured Streaming versions of the cleaning, counting and lookup jobs.

Every stream reads files that keep arriving in a source folder, keeps its progress and
state in a checkpoint folder, and writes to a sink that tolerates replays: an append-only
Parquet file sink (exactly once through its commit log) or a changelog whose batches are
rewritten whole on replay. Stopping and restarting with the same checkpoint resumes where
the last committed batch ended.
"""
