"""Streaming and incremental versions of the cleaning, totals and log-ingest jobs.

Every job keeps its progress in a checkpoint folder given by the caller, so a stopped
job restarts where it left off. Sinks are idempotent per micro-batch (a batch rewrites
only its own folder), so a batch replayed after a failure never duplicates rows.
"""
