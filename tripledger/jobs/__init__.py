"""Batch jobs that modify a store. Each is safe to retry after a failure."""
