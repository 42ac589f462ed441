"""Batch jobs that write tables. Each can be rerun without duplicating its output."""
