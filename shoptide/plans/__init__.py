"""Built-in reports: functions of ``(spark, data_dir)`` that run the library on a directory of shop tables.

Reports write any output to a new directory under ``spark.checkpoint.dir``. A report that can be expressed
in plain SQL has an equivalent DuckDB query defined next to it as ``<NAME>_SQL``, and the tests compare
the two results. These reference queries are written for clarity and are not optimized for scale.
"""
