"""Streaming jobs. Each streams an input table, incrementally updates its result under ``output`` and returns it.

By default a job processes the available files and stops; when rerun with the same ``output``, it
resumes from its checkpoint. A ``.sql`` file named after a job contains the equivalent DuckDB query.
"""
