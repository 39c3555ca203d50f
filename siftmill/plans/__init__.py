"""Batch jobs. Each job is a function that takes a SparkSession and the input table folder and returns its result.

Jobs that write data accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. A ``.sql`` file named after a job contains the equivalent DuckDB query.
"""
