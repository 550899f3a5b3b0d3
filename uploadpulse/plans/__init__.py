"""Whole queries over a folder of tables.

Each query is a function ``(spark, root)`` where ``root`` is a folder
holding the input tables as ``<name>.parquet``. It returns a DataFrame and,
for jobs that keep tables, writes them under the session's shared work
folder first.
"""
