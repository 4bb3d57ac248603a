"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few accounts with very large baskets make it enumerate
exponentially many itemsets. This module grows itemsets one item at a time instead, extending each
within a basket only by items that were frequent with the same prefix at the previous size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
)

from playtally.operators.skew import lookup
from playtally.session import get_shuffle_partitions
from playtally.sources.workspace import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return `items` and `count` for itemsets of size 2 to `max_size` in at least `min_count` baskets.

    `baskets` must have a sorted array `items` of distinct ids, each individually frequent.
    Only counts are shuffled: baskets are re-read for each size and exploded within their partition.
    """
    basket_counts = (
        baskets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    candidates = materialize(
        basket_counts.repartition(get_shuffle_partitions(baskets.sparkSession)),
        "baskets",
    )
    prefix: list[str] = []
    results = []
    for size in range(1, max_size):
        item_col = f"item_{size}"
        suffix = F.slice("items", col("index") + 2, F.size("items"))
        candidates = candidates.select(
            "*", posexplode("items").alias("index", item_col)
        ).select(*prefix, item_col, "baskets", suffix.alias("items"))
        prefix = [*prefix, item_col]
        frequent = materialize(
            candidates.select(*prefix, "baskets", explode("items").alias("item"))
            .groupBy(*prefix, "item")
            .agg(F.sum("baskets").alias("count"))
            .filter(col("count") >= min_count),
            "sets",
        )
        results.append(frequent.select(array(*prefix, "item").alias("items"), "count"))
        extensions = frequent.groupBy(*prefix).agg(
            collect_list("item").alias("extensions")
        )
        pruned_items = sort_array(array_intersect("items", "extensions"))
        candidates = lookup(
            candidates, extensions.filter(F.size("extensions") > 1), prefix
        ).select(*prefix, "baskets", pruned_items.alias("items"))
    return reduce(DataFrame.unionByName, results)
