"""Materialized results kept up to date from streaming data."""
