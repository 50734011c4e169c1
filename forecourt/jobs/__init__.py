"""Batch jobs that keep stored tables and exports up to date. Each can be rerun after a failure."""
