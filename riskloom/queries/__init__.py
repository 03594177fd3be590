"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each job writes to a new scratch directory, and its query reads the output back and returns
it. The ``*_sql`` modules compute the same results in DuckDB SQL as an independent check.
"""
