"""Idempotent batch jobs that read input files and store the results."""
