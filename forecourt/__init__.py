"""Fuel-price analytics on Spark: from landed feed responses to tables, checks and dashboards."""
