"""End-to-end batch jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame. Jobs that also write
(tables, text folders, models, quarantine files) write under ``output``, or under a fresh
folder in the shared checkpoint folder when ``output`` is not given. SQL constants beside a job
state the same result for DuckDB over the input tables, as an independent check.
"""
