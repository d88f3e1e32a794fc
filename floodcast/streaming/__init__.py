"""Streaming and incremental variants of the batch jobs, with the same results."""
