"""Embed small sets of rows as query literals, so they are identical across plan branches and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import ArrayType, StructType

# ``lit`` does not accept structs, so rows are serialized as JSON. These options make the round trip lossless.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "mode": "FAILFAST",
}


def serialize_row(row: Column) -> Column:
    """Serialize a struct to the JSON format expected by ``build_literal_array``."""
    return to_json(row, _LOSSLESS_JSON_OPTIONS)


def build_literal_array(rows: Sequence[str], schema: StructType) -> Column:
    """Build a literal array of structs from JSON-serialized rows."""
    return from_json(
        lit(f"[{','.join(rows)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )
