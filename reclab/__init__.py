"""reclab: item similarity, recommendation and model-fitting jobs on Spark DataFrames.

The package is organised by role:

* ``reclab.sources``   -- readers and writers (Parquet tables, raw rating lines, text exports).
* ``reclab.operators`` -- DataFrame-to-DataFrame building blocks (similarity, ranking, metrics, ...).
* ``reclab.functions`` -- column expressions and registered user functions.
* ``reclab.plans``     -- whole jobs over named tables, each a function of ``(spark, data_dir)``.
* ``reclab.streaming`` -- Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
