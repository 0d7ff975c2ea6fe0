"""kestrel: analytics jobs on Spark DataFrames.

Jobs cover banking fraud checks (staged loads, curation, flags, customer
history), retail sales reports, a flat-extract to star-schema build with
dashboard measures, road-accident profiling and a taxi fare study.  Each job is
a function from DataFrames to a DataFrame; the ``plans`` modules add thin
``(spark, root)`` wrappers that read the named Parquet tables under ``root``.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
