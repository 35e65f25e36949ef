"""encore: recommendation analytics on implicit feedback, built on Spark.

The package loads raw listening-profile lines (play counts, artist names and
artist aliases), cleans and canonicalizes them, trains implicit-feedback ALS
models, produces named top-k recommendations and evaluates recommenders with
per-user AUC.  Every operator takes and returns Spark DataFrames; nothing is
collected to the driver except scalar results such as a grid of AUC values.

Sub-packages:

* ``encore.functions``  - column expressions (parsing, hashing, vector math)
* ``encore.sources``    - line tables, strict and lenient loaders, table store
* ``encore.operators``  - aliases, aggregates, splits, sampling, scoring,
  evaluation, recommendation, approximate statistics and ALS training
* ``encore.plans``      - whole jobs of the form ``job(spark, data_dir)``
* ``encore.streaming``  - Structured Streaming ingest, totals and upserts
"""

__version__ = "0.1.0"
