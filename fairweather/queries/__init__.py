"""Predefined queries over a directory of input datasets. Each takes ``(spark, data_dir)``.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``<module>_sql.py`` with equivalent DuckDB SQL; the tests compare the results of the two.
"""
