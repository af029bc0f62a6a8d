"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the input tables, and
returns its result as a DataFrame. Where a job's result can be stated in SQL,
the SQL sits beside it as a constant, for tests against an independent engine.
"""
