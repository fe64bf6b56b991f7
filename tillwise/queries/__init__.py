"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed
in plain SQL, a matching ``*_SQL`` constant provides a DuckDB reference query, which the tests use
to validate the Spark output.
"""
