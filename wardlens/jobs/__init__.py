"""Batch jobs that run plans against stored tables and files. Every job is safe to rerun, even after a failure."""
