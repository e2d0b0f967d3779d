"""hirelake: cycle-hire trip data from published CSV extracts to a borough-year mart, on Spark.

The package is a set of plain functions over DataFrames:

* ``functions``  column expressions (station keys, durations, period dates, CSV fields, WKT)
* ``sources``    readers and writers (input tables, URL catalog, lake, manifest, seeds)
* ``operators``  relational building blocks (harmonising extracts, data checks, reports,
                 graph, approximate and learning jobs)
* ``plans``      composite jobs (staging, fact, dimension, mart, checked build, refreshes)
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one entry point per job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
