"""keyflow: continuously updated keyed aggregates on Spark.

Reads delimited records from landed files, topics and line streams; decodes
them leniently or strictly; keeps per-key counts, sums and maxima in arrival
order; and publishes the results as append, retract or upsert changelogs to
the console, files, topics, SQL tables and search indexes.  Every job is a
DataFrame plan, so the same code runs in batch and in Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
