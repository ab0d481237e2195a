"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value
