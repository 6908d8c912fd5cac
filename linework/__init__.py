"""linework: batch and streaming analytics over text lines and key/value pairs on Spark.

The library turns folders of text files (or tables of line records) into word counts,
per-key aggregates, sorted outputs, percentiles, sketches and validated typed tables.
Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so Catalyst plans it and the work is spread over the cluster.

Layout:

* ``linework.functions``  column expressions: strict number parsing, tokenizing.
* ``linework.sources``    text and table readers, text and table writers.
* ``linework.operators``  composable operators: aggregates, sorts, top-n, sketches.
* ``linework.plans``      ready-made queries over line tables and path-to-path jobs.
* ``linework.streaming``  the same aggregates kept up to date while files land.
"""

__version__ = "0.1.0"
