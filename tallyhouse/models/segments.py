"""Customer segmentation using k-means on recency, frequency and spend."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.domain import DEFAULT_SEED, PERIOD_END
from tallyhouse.functions.numbers import from_cents
from tallyhouse.plans.customers import compute_rfm_metrics
from tallyhouse.sources.scratch import materialize

_MEASURES = ("recency_days", "frequency", "total_spend")


def customer_segments(
    orders: DataFrame,
    products: DataFrame,
    count: int = 5,
    as_of: date = PERIOD_END,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each buyer with positive spend to one of ``count`` segments.

    The RFM metrics are heavy-tailed, so they are log-transformed and standardized. Segments are
    numbered from 0 by ascending spend to keep labels comparable across runs. If all buyers have
    identical metrics, they form a single segment.
    """
    rfm = compute_rfm_metrics(orders, products, as_of).filter("cents > 0")
    buyers = materialize(
        rfm.withColumn("total_spend", from_cents("cents")).select(
            "customer_id", *_MEASURES
        )
    )
    log_metrics = [log1p(name) for name in _MEASURES]
    moments = buyers.agg(
        *(struct(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", lit(0))

    standardized = [
        (metric - mean) / (stddev or 1.0)
        for metric, (mean, stddev) in zip(log_metrics, moments)
    ]
    points = buyers.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=count, seed=seed, maxIter=60, tol=5e-3).fit(points)
    centers = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(points).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
