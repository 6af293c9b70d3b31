"""Whole jobs over the named tables of a data folder.

Each public job is a function of ``(spark, data_dir)`` that reads the tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that also write files put them into a
new folder below the session's shared folder (see ``reclab.session``). Where plain SQL can state
a job's result, the module also carries that SQL as a constant named after what it computes;
the tests run it with DuckDB against the same tables.
"""
