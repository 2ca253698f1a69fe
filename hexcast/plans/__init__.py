"""Batch jobs and reports.

Each job takes a SparkSession and the path of the `source` namespace, and returns a DataFrame. Jobs that write
tables also take the path of an `output` namespace, which defaults to a new scratch directory.

Each module has a companion `<module>_sql.py` with equivalent brute-force DuckDB queries, which the tests use as
reference implementations.
"""
