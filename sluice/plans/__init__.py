"""Pipeline specs, the pipeline runner, and ready-made jobs over the landing tables.

Every ``*_jobs`` function takes a Spark session and the folder holding the
landing tables and returns a DataFrame; the module-level ``*_SQL`` constants
state, for DuckDB over the same tables, what a job returns.
"""
