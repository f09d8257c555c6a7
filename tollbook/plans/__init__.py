"""Batch jobs that modify stored state: ingest, export, purge and the cycle that runs them."""
