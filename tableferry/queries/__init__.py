"""Predefined queries that run the library's jobs on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains a ``NAME.parquet``
for each table listed in the README. The directory is never modified: jobs that write data run on
copies (see :mod:`tableferry.queries.rehearsal`).

The ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL.
"""
