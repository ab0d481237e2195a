"""Sales analytics for an online store, built on Spark.

``tallyhouse.jobs`` provides ready-made jobs that take a SparkSession and a folder of raw tables. The
underlying packages take and return DataFrames, so they work on tables from any source.
"""

__version__ = "0.1.0"
