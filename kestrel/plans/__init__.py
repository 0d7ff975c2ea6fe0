"""The jobs, each as a DataFrame function plus a ``(spark, root)`` entry point
that reads its input tables from Parquet files under ``root``."""
