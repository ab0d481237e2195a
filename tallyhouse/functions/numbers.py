"""Column expressions for monetary amounts and ratios.

Amounts are summed as integer cents. Integer sums do not depend on row order, so totals are
identical across clusters and retries, whether computed in one batch or incrementally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when

from tallyhouse.functions import ColumnOrName, to_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return rint(to_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a monetary amount."""
    return to_column(cents) / 100.0


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast a 64-bit integer to decimal so that multiplying two such values cannot overflow."""
    return to_column(value).cast("decimal(19, 0)")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def growth_pct(
    cents: ColumnOrName, base_cents: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return the percentage change from ``base_cents``, or 0.0 if either amount is null or the base is zero.

    When ``decimals`` is set, the division uses decimal arithmetic so that ties always round
    away from zero, which binary floating point cannot guarantee.
    """
    scaled_delta = (to_wide_decimal(cents) - to_wide_decimal(base_cents)) * 100
    if decimals is None:
        growth = try_divide(scaled_delta.cast("double"), to_column(base_cents))
    else:
        growth = F.round(
            try_divide(scaled_delta, to_wide_decimal(base_cents)), decimals
        ).cast("double")
    return coalesce(growth, lit(0.0))
