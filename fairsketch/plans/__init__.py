"""Predefined plans over the standard tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame; all other parameters have
defaults. Plans that write tables take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` contain the equivalent DuckDB SQL queries.
"""
