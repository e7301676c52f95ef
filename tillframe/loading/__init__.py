"""Validate staged inserts and load them into tables that satisfy all constraints."""
