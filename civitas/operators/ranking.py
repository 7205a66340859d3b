"""Exact competition rank within large groups, without a window per group.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group
to one task.  Here the rank is computed as

    rank(v) = 1 + (number of rows of the group with a value > v)

in three bounded steps:

1. rows are pre-aggregated to distinct (group, value) pairs with their
   multiplicity, so equal values (ties) cost one row;
2. each group's distinct values are cut into ``buckets`` value ranges at
   approximate percentiles; the count of rows in higher buckets comes from a
   small (groups × buckets) table;
3. the count of larger values inside the same bucket comes from a window
   over (group, bucket), which holds about 1/buckets of a group's distinct
   values.

Approximate percentiles only decide bucket boundaries; the rank itself is
exact.  Null values rank after all others, sharing ``1 + non-null rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_group_rank(df: DataFrame, group: str, value: str, rank_col: str,
                     buckets: int = 64) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows of the same ``group`` whose
    ``value`` is strictly larger; null values rank last, together.

    ``df`` is read twice (distinct values, and the final join); pass a
    materialized DataFrame when it is expensive to compute.
    """
    distinct = (df.where(F.col(value).isNotNull()).groupBy(group, value)
                .agg(F.count(F.lit(1)).alias("__n")))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(group).agg(
        F.percentile_approx(value, fractions, 10 * buckets).alias("__bounds"))
    bucketed = distinct.join(bounds, group).withColumn(
        "__b", F.size(F.filter("__bounds", lambda x: x < F.col(value)))).drop("__bounds")
    per_bucket = bucketed.groupBy(group, "__b").agg(F.sum("__n").alias("__bn"))
    higher = Window.partitionBy(group).orderBy(F.col("__b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    above = per_bucket.select(group, "__b", F.coalesce(F.sum("__bn").over(higher), F.lit(0))
                              .alias("__above"))
    within = Window.partitionBy(group, "__b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (bucketed.join(above, [group, "__b"])
              .select(group, value, (F.lit(1) + F.col("__above")
                                     + F.coalesce(F.sum("__n").over(within), F.lit(0)))
                      .cast("int").alias(rank_col)))
    non_null = per_bucket.groupBy(group).agg((F.sum("__bn") + 1).cast("int").alias("__null_rank"))
    out = df.join(ranked, [group, value], "left").join(non_null, group, "left")
    return out.withColumn(rank_col, F.coalesce(F.col(rank_col), F.col("__null_rank"), F.lit(1))
                          ).drop("__null_rank")
