"""Reports over the retail tables.

Every report is a function ``(spark, source, ...) -> DataFrame``, where ``source`` is anything
that :func:`tillframe.sources.tables.open_tables` accepts.
"""
