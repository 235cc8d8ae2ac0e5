"""sluice: a configuration-driven ETL library on Spark's DataFrame API.

A JSON or YAML spec names a source, business rules, SQL filters and a
partitioned target; the library turns it into one lazy DataFrame plan.  Around
that core it offers rule-based validation reports, type 2 slowly changing
dimensions and conditional merges, surrogate keys that link lake files to a
relational table, joins across separately credentialed buckets, and
multi-file ingestion with name checks, routing and run dates.
"""

__version__ = "0.1.0"
