"""Ratings analytics and recommendations on Spark.

Every public function maps DataFrames to DataFrames (or writes them) and is
built from Spark SQL expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``functions`` - column expressions: number parsing, text splitting, output formats.
* ``sources``   - readers for the ratings tables and the raw delivered text lines, and text sinks.
* ``operators`` - validation, aggregates, rankings, title lookup, heavy hitters,
  merges into stored tables, and the factor-model recommender.
* ``plans``     - the end-to-end queries, each a function of ``(spark, data_dir)``.
* ``streaming`` - the same aggregates kept current while ratings arrive.
* ``cli``       - run any query from the command line and write its result.
* ``session``   - the shared folder (``spark.checkpoint.dir``) jobs write to.
"""

__version__ = "0.1.0"
