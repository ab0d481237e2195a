"""Deterministic random columns derived from a seed and a row key.

``rand(seed)`` gives a row a different value whenever the partitioning changes or a task is retried on
reordered input. Hashing the key instead makes the output reproducible on any cluster.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cos,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import (
    timestamp_ntz_literal,
    add_seconds,
    seconds_between,
)

# A double can represent any 52-bit integer plus 0.5 exactly.
_UNIFORM_BITS = 52

_MAX_EXACT_POISSON_MEAN = 50
_INVERSION_STATE_TYPE = "struct<rest: double, mass: double, count: bigint>"


class KeyedRandom:
    """Deterministic random value generator for rows identified by ``key``.

    Each method takes the name of a random stream; streams with different names are independent.
    """

    def __init__(self, seed: int, *key: ColumnOrName):
        self._seed = seed
        self._key = key

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        digest = xxhash64(lit(f"{self._seed}/{name}"), *self._key)
        return (
            shiftrightunsigned(digest, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    def real(self, name: str, low: float, high: float, decimals: int) -> Column:
        """Sample uniformly between ``low`` and ``high``, rounding to ``decimals`` places."""
        scale = 10.0**decimals
        return rint((low + self.uniform(name) * (high - low)) * scale) / scale

    def integer(self, name: str, low: int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return least(low + floor(self.uniform(name) * (high - low + 1)), lit(high))

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{name}/radius")))
        return mean + stddev * radius * cos(math.tau * self.uniform(f"{name}/angle"))

    def pareto(self, name: str, shape: float) -> Column:
        """Sample from a Pareto distribution with minimum 1, monotonically increasing in ``uniform(name)``."""
        return F.pow(1 - self.uniform(name), -1 / shape)

    def binomial(self, name: str, trials: Column, probability: float) -> Column:
        """Sample the number of successes in ``trials`` independent trials without simulating each one.

        Uses exact inverse transform sampling when few successes or failures are expected. Otherwise, falls
        back to a normal approximation with the same mean and variance.
        """
        if probability > 0.5:
            return trials - self.binomial(name, trials, 1 - probability)

        def update_state(state: Column, count: Column) -> Column:
            residual = state["rest"] - state["mass"]
            pmf = (
                state["mass"]
                * (trials - count + 1)
                / count
                * (probability / (1 - probability))
            )
            return when(
                residual > 0, struct(residual, pmf, count).cast(_INVERSION_STATE_TYPE)
            ).otherwise(state)

        initial_state = struct(
            self.uniform(name), F.pow(lit(1 - probability), trials), lit(0)
        ).cast(_INVERSION_STATE_TYPE)
        counts = sequence(lit(1), least(trials, lit(4 * _MAX_EXACT_POISSON_MEAN)))
        mean = trials * probability
        normal_approx = rint(
            mean + sqrt(mean * (1 - probability)) * self.normal(name, 0, 1)
        ).cast("bigint")
        return (
            when(
                mean > _MAX_EXACT_POISSON_MEAN,
                least(greatest(normal_approx, lit(0)), trials),
            )
            .when(initial_state["rest"] <= initial_state["mass"], 0)
            .otherwise(aggregate(counts, initial_state, update_state)["count"])
        )

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Sample uniformly from a small list of options."""
        return get(
            lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def midnight(self, name: str, start_date: date, end_date: date) -> Column:
        """Sample a midnight timestamp uniformly from ``start_date`` to ``end_date``, inclusive."""
        return add_seconds(
            timestamp_ntz_literal(start_date),
            self.integer(name, 0, (end_date - start_date).days) * 86_400,
        )

    def time_between(self, name: str, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Sample uniformly from ``[start, end)`` in whole-second steps; return ``start`` if the range is empty."""
        max_offset = greatest(-seconds_between(end, start) - 1, lit(0))
        return add_seconds(start, self.integer(name, 0, max_offset))
