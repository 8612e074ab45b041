"""Built-in queries over a recorded feed. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the output
read back from it. Each subpackage keeps DuckDB reference SQL for the same results next to its
``queries.py``; see :mod:`tickpane.plans.plain_sql`.
"""
