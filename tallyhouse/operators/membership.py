"""Pre-filtering a large table by the keys of a small one, before any shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    count,
    expr,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions import ColumnOrName, to_column

# Four keys per word at four bits per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 22


class BloomFilter:
    """A Bloom filter over the ``key`` values of ``wanted``, which is read more than once.

    The filter is a table of at most four million 64-bit words, so it can always be broadcast. Above sixteen
    million keys the false positive rate rises, but there are never false negatives. If the first key column
    is an integer, its min/max range is also pushed down to the scan, which skips files unless an old key in
    ``wanted`` widens the range. Keys must not be null.
    """

    def __init__(self, wanted: DataFrame, *key: ColumnOrName):
        key_types = [field.dataType for field in wanted.select(*key).schema]
        # Cast to the same types, because equal numbers of different widths hash differently.
        self._key = [
            to_column(column).try_cast(key_type)
            for column, key_type in zip(key, key_types)
        ]
        range_aggs = (
            [F.min(key[0]), F.max(key[0])]
            if isinstance(key_types[0], IntegralType)
            else []
        )
        key_count, *self._range = wanted.agg(count("*"), *range_aggs).first()
        self._word_count = min(key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = (
            self._hashed(wanted).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
        )

    def maybe(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return self._probed(df).filter(self._passes()).select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``maybe`` filters out."""
        return (
            self._probed(df)
            .filter(~self._passes().eqNullSafe(True))
            .select(*df.columns)
        )

    def _passes(self) -> Column:
        has_bits = expr("_bits & _mask = _mask")
        return (
            self._key[0].between(*self._range) & has_bits if self._range else has_bits
        )

    def _probed(self, df: DataFrame) -> DataFrame:
        return self._hashed(df).join(broadcast(self._words), "_word", "left")

    def _hashed(self, df: DataFrame) -> DataFrame:
        bits = (
            expr(f"1L << CAST(_hash >> {6 * i} & 63 AS INT)")
            for i in range(_BITS_PER_KEY)
        )
        word_index = shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % self._word_count
        hashed = df.withColumn("_hash", xxhash64(*self._key))
        return hashed.withColumns(
            {
                "_word": word_index,
                "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
            }
        )
