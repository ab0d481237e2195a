"""Job entry points. Each takes a SparkSession and a raw data folder and returns a DataFrame.

A job reads its input tables and passes them, with any extra keyword ``options``, to the
function or class that implements it. Jobs that write data accept an ``output`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``.
"""
