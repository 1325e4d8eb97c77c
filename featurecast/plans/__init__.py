"""Batch jobs on the player tables.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; each module lists its jobs in
``JOBS``. Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Shared transformations are in ``players`` and ``panel``. Modules named
``*_sql`` contain independent reference implementations in DuckDB SQL.
"""
