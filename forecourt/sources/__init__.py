"""Readers and writers: raw tables, feed responses, stored tables and dashboard exports."""
