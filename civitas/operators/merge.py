"""Keyed merges of a batch into an existing state: upsert, insert-if-absent
and stable surrogate keys.

Parquet files cannot be updated in place, so a merge computes the complete
new state as a DataFrame (a full outer join on the key, shuffled once per
side) which the caller writes as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_T, _B = "__in_target", "__in_batch"


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 values: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    With ``null_safe`` (the default) null keys match null keys.  For keys
    that are never null, ``null_safe=False`` gives the same result with a
    plain equi-join, which reuses the hash partitioning both sides already
    have on the key (for instance from a latest-row window) instead of
    shuffling them again.

    Returns one row per key present in either side with ``acao`` set to
    ``insert`` (batch only), ``update`` (both; even when nothing changed) or
    ``keep`` (target only).  ``values`` come from the batch row when present.
    Both sides must hold at most one row per key.
    """
    t = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys],
                      *[F.col(v).alias(f"__t_{v}") for v in values]).withColumn(_T, F.lit(True))
    b = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys],
                     *[F.col(v).alias(f"__b_{v}") for v in values]).withColumn(_B, F.lit(True))
    cond = None
    for k in keys:
        left, right = F.col(f"__t_{k}"), F.col(f"__b_{k}")
        c = left.eqNullSafe(right) if null_safe else left == right
        cond = c if cond is None else cond & c
    j = t.join(b, cond, "full_outer")
    in_t, in_b = F.col(_T).isNotNull(), F.col(_B).isNotNull()
    acao = F.when(in_t & in_b, "update").when(in_b, "insert").otherwise("keep")
    cols: list[Column] = [F.when(in_b, F.col(f"__b_{k}")).otherwise(F.col(f"__t_{k}")).alias(k)
                          for k in keys]
    cols.append(acao.alias("acao"))
    cols += [F.when(in_b, F.col(f"__b_{v}")).otherwise(F.col(f"__t_{v}")).alias(v) for v in values]
    return j.select(*cols)


def assign_surrogate_ids(spark, keys: DataFrame, key: str, previous: DataFrame | None = None,
                         id_col: str = "id") -> DataFrame:
    """Stable 64-bit ids for the distinct values of ``key``.

    Keys already in ``previous`` (columns ``key``, ``id_col``) keep their id;
    new keys get ``max(previous id) + their rank among the new keys``, so
    ids are positive, unique, the same on every rerun and larger than all
    earlier ids.  The rank is computed without a single-partition window:
    new keys are range-partitioned and sorted, the sorted data is
    checkpointed (so both uses see the same partitions), per-partition
    counts give each partition its offset, and a row's rank is its offset
    plus its position inside the partition.
    """
    from civitas.session import checkpoint_dir

    checkpoint_dir(spark)
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if previous is not None:
        prev = previous.select(key, id_col)
        new = distinct.join(prev.select(key), key, "left_anti")
        # One scalar: the largest id handed out so far.
        base = prev.agg(F.max(id_col)).first()[0] or 0
    else:
        prev = None
        new = distinct
        base = 0
    ordered = (new.orderBy(key)
               .withColumn("__p", F.spark_partition_id())
               .withColumn("__m", F.monotonically_increasing_id())
               .checkpoint())
    firsts = ordered.groupBy("__p").agg(F.min("__m").alias("__m0"), F.count(F.lit(1)).alias("__n"))
    # Offsets over the (few) partitions: one row per partition.
    w = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets), "__p").select(
        key, (F.lit(base) + F.col("__off") + (F.col("__m") - F.col("__m0")) + 1).cast("bigint")
        .alias(id_col))
    return numbered if prev is None else prev.unionByName(numbered)


_PLACE, _NTH, _KNOWN, _KEY = "__place", "__nth", "__known_id", "__key"
_PLACES_PER_TASK = 33  # bits of monotonically_increasing_id that count rows within a partition


def key_text(rows: DataFrame, key: Sequence[str]) -> Column:
    """One text per combination of key values; different values, or null, give different texts."""
    types = dict(rows.dtypes)

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        if types[name] == "string":
            escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
            value = F.when(value == "-", F.lit("\\-")).otherwise(escaped)
        return F.coalesce(value, F.lit("-"))

    return F.concat_ws("|", *[part(k) for k in key])


def place_rows(rows: DataFrame, key: Sequence[str], previous: DataFrame | None = None) -> DataFrame:
    """Give every row a place among the rows of its task; rows with equal keys share one.

    The result must be written before :func:`number_places` turns places into ids.
    Rows that are already divided by the key, as after :func:`latest_rows`, are
    neither shuffled nor sorted again.  ``previous`` (columns ``chave``,
    ``novo_id``) holds the ids given earlier.
    """
    rows, by = rows.withColumn(_KEY, key_text(rows, key)), list(key)
    if previous is None:
        rows = rows.withColumn(_KNOWN, F.lit(None).cast("bigint"))
    else:
        known = previous.select(F.col("chave").alias(_KEY), F.col("novo_id").alias(_KNOWN))
        rows, by = rows.join(known, _KEY, "left"), [_KEY]
    so_far = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(_NTH, F.count(F.lit(1)).over(so_far))
    if previous is not None:  # new keys come first, so that their ids have no gaps
        rows = rows.sortWithinPartitions(F.col(_KNOWN).isNotNull(), _KEY)
    return rows.withColumn(_PLACE, F.monotonically_increasing_id() - F.col(_NTH) + 1)


def number_places(spark: SparkSession, placed: DataFrame, id_col: str, previous: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Rows written after :func:`place_rows` with their ids in ``id_col``, and all ids given so far.

    Known keys keep their id; new ones get larger ids than all earlier ones.
    """
    task = F.shiftright(_PLACE, _PLACES_PER_TASK)
    within = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACES_PER_TASK) - 1))
    last = 0 if previous is None else previous.agg(F.max("novo_id")).first()[0] or 0
    offsets = []  # one row per task
    for number, n in sorted(placed.where(F.col(_KNOWN).isNull()).groupBy(task).agg(F.max(within) + 1).collect()):
        offsets.append((number, last))
        last += n
    starts = F.broadcast(spark.createDataFrame(offsets, "__task bigint, __start bigint"))
    new_id = F.coalesce(_KNOWN, F.col("__start") + within + 1)
    numbered = placed.join(starts, task == F.col("__task"), "left").withColumn(
        id_col, new_id.cast(placed.schema[id_col].dataType if id_col in placed.columns else "bigint"))
    ids = numbered.where(F.col(_NTH) == 1).select(F.col(_KEY).alias("chave"), F.col(id_col).cast("bigint").alias("novo_id"))
    if previous is not None:
        ids = ids.unionByName(previous.select("chave", "novo_id").join(ids.select("chave"), "chave", "left_anti"))
    return numbered.drop("__task", "__start", _PLACE, _NTH, _KNOWN, _KEY), ids
