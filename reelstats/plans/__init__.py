"""End-to-end queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``ratings.parquet``,
``movies.parquet``, ``rating_lines.parquet``, ...). Queries that write
(reports, quarantines, merged tables, stream sinks) write below the shared
folder named by ``spark.checkpoint.dir``.
"""
