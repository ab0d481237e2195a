"""Outlier detection for accounts with atypical buying patterns, such as resellers and shared accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.domain import QUANTITY_RANGE
from tallyhouse.functions.numbers import from_cents
from tallyhouse.functions.text import normalize_match_key
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.sources.scratch import materialize

_SIGNALS = (
    "line_count",
    "total_spend",
    "active_days",
    "busiest_day",
    "bulk_lines",
    "returns",
    "mailbox_sharers",
)

# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816

# Floor on the standard deviation: a single occurrence of a mostly-zero signal gets a z-score of about 1.
_MIN_DEVIATION = 0.7


def unusual_customer_scores(
    orders: DataFrame, products: DataFrame, customers: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Score each buyer by their highest robust z-score across all signals.

    Signals are log-transformed and standardized with a median and standard deviation estimated from
    percentiles, so outliers cannot skew them. ``main_signal`` is the signal that produced the
    ``score``, and buyers scoring at least ``threshold`` are flagged ``unusual``.
    """
    buyers = materialize(_compute_signals(orders, products, customers))
    log_signals = {name: log1p(greatest(name, lit(0))) for name in _SIGNALS}
    agg_exprs = (
        percentile_approx(log_signals[name], [0.5, 0.9], accuracy=500).alias(name)
        for name in log_signals
    )
    percentiles = buyers.agg(*agg_exprs).first()

    def score_signal(name: str) -> Column:
        median, p90 = percentiles[name] or (0.0, 0.0)
        score = (log_signals[name] - median) / max(
            (p90 - median) / _NORMAL_P90, _MIN_DEVIATION
        )
        return struct(
            greatest(score, lit(0.0)).alias("score"), lit(name).alias("signal")
        )

    return buyers.withColumn("extreme", greatest(*map(score_signal, _SIGNALS))).select(
        *buyers.columns,
        "extreme.score",
        when(col("extreme.score") > 0, col("extreme.signal")).alias("main_signal"),
        (col("extreme.score") >= threshold).alias("unusual"),
    )


def _compute_signals(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    daily_activity = (
        build_priced_lines(orders.filter("customer_id IS NOT NULL"), products)
        .groupBy("customer_id", "order_day")
        .agg(
            count("*").alias("lines"),
            F.sum("cents").alias("cents"),
            count_if(col("quantity") > QUANTITY_RANGE[1]).alias("bulk_lines"),
            count_if(col("quantity") < 0).alias("returns"),
        )
    )
    buyers = daily_activity.groupBy("customer_id").agg(
        F.sum("lines").alias("line_count"),
        from_cents(coalesce(F.sum("cents"), lit(0))).alias("total_spend"),
        count("order_day").alias("active_days"),
        F.max(when(col("order_day").isNotNull(), col("lines")).otherwise(0)).alias(
            "busiest_day"
        ),
        F.sum("bulk_lines").alias("bulk_lines"),
        F.sum("returns").alias("returns"),
    )
    accounts = customers.select(
        "customer_id", normalize_match_key("email").alias("mailbox")
    )
    mailboxes = accounts.groupBy("mailbox").agg(
        (count("*") - 1).alias("mailbox_sharers")
    )
    enriched_accounts = join_dimension(
        accounts, mailboxes.filter("mailbox_sharers > 0"), "mailbox", "left"
    )
    return (
        buyers.join(
            enriched_accounts.withColumn("known_account", lit(True)),
            "customer_id",
            "left",
        )
        .fillna({"known_account": False, "mailbox_sharers": 0})
        .select("customer_id", "known_account", *_SIGNALS)
    )
