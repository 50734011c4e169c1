"""Structured Streaming jobs that maintain stored tables.

Snapshots repeat prices that are over a year old, so no job sets a watermark and late rows are never dropped.
Each job produces the same table regardless of arrival order, batch boundaries, replays and restarts.
"""
