"""fulltime: football results ELT and league analytics on Apache Spark.

Layers follow the classic raw -> staged -> mart flow:

* ``fulltime.sources``   read the raw tables, parse feed CSV lines, fetch feed files.
* ``fulltime.functions`` column expressions (field extraction, tolerant parsing, points, formatting).
* ``fulltime.operators`` DataFrame -> DataFrame building blocks (staging, team rows, tables, series).
* ``fulltime.plans``     multi-step jobs that write tables (ingest, refresh, exports, merges).
* ``fulltime.streaming`` Structured Streaming versions of the incremental jobs.
* ``fulltime.jobs``      one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
