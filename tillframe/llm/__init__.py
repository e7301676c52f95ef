"""Preprocessing of text, web pages and embeddings for language model training.

Each operator is a module of DataFrame functions; ``jobs`` applies them to a folder of tables.
The rest of the library does not depend on this package.
"""
