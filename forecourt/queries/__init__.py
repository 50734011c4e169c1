"""Predefined queries, grouped by topic. Each takes a session and the location of the raw tables.

A query that wraps a job runs it in a temporary directory and returns its output; to persist
the outputs, call the job in ``forecourt.jobs`` or ``forecourt.streaming`` with an output location.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them. The SQL is
written for clarity, in DuckDB's dialect, and the tests compare the two results.
"""
