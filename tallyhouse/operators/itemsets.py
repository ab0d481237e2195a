"""Level-wise frequent itemset mining over projected databases, using aggregations that can spill to disk.

Each row holds a frequent ``prefix``, the basket suffix that follows it (``rest``), and the total ``weight`` of
those baskets. The suffix retains only items that are frequent together with the prefix, so larger candidates
are generated only from the items of smaller frequent itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize, delete_materialized


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return each itemset, as sorted ``items``, whose total basket ``weight`` is at least ``min_support``.

    ``baskets`` is a materialized table of distinct ``items`` and their ``weight``.
    """
    projected = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), col("items").alias("rest"), "weight"
    )
    levels = [_find_frequent_extensions(projected, min_support)]
    to_delete = []
    while levels[-1].count() > 1:
        projected = materialize(_build_projected_database(projected, levels[-1]))
        delete_materialized(*to_delete)
        to_delete = [projected]
        levels.append(_find_frequent_extensions(projected, min_support))
    delete_materialized(*to_delete)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(array_append("prefix", col("item")).alias("items"), "weight")


def _find_frequent_extensions(projected: DataFrame, min_support: int) -> DataFrame:
    extensions = projected.withColumn("item", explode("rest")).groupBy("prefix", "item")
    return materialize(
        extensions.agg(F.sum("weight").alias("weight")).filter(
            col("weight") >= min_support
        )
    )


def _build_projected_database(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend each prefix with every frequent item in its suffix. The later frequent items form the new suffix."""
    extensions = (
        frequent.groupBy("prefix")
        .agg(collect_list("item").alias("choices"))
        .filter(size("choices") > 1)
    )
    pruned = join_dimension(projected, extensions, "prefix").withColumn(
        "rest", sort_array(array_intersect("rest", "choices"))
    )
    return (
        pruned.select("prefix", "rest", "weight", posexplode("rest"))
        .filter(col("pos") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("col")).alias("prefix"),
            F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
