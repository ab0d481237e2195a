"""Models trained on the store's tables, using Spark ML or aggregations.

Models that predict from a ``cutoff`` onward are trained only on orders dated before it.
"""

from datetime import date

# The start of the last quarter of the trading period, which is held out by default.
DEFAULT_CUTOFF = date(2025, 10, 1)
