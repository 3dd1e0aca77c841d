"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The companion ``*_sql.py`` modules
provide reference implementations in DuckDB SQL, which the tests use to verify the results.
"""
