"""Named queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Queries that
write (tables, message files, checkpoints) use fresh folders under ``spark.checkpoint.dir``.
"""
