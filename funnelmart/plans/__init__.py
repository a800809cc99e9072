"""Batch jobs: each reads raw tables from ``input_dir`` and returns its result as a DataFrame.

Jobs that write tables take an ``output_dir``, the root of a ``Warehouse``. It defaults to a new
directory under ``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the equivalent
query is in the ``sql`` directory, and the tests compare the two results.
"""
