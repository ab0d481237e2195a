"""Streaming jobs that process the raw tables incrementally as files arrive.

Orders can arrive more than a year late and must still be counted, so no job sets a watermark. Spark's
state store holds only aggregates; state that grows with the number of orders is kept in Parquet tables.
"""
