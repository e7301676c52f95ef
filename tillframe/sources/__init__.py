"""Data sources and sinks: files, databases, insert scripts and the warehouse."""
