"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: The hashes of a label are first ranked in so many parts.
PARTS = 64


def draw_texts(labelled: DataFrame, texts: DataFrame, per_label: dict | int, value: Column | None = None) -> list[Row]:
    """Some different texts of each label, as rows ``label``, ``hash``, ``value``.

    ``labelled`` has the columns ``label`` and ``hash``, the ``xxhash64`` of a text
    in the column ``text`` of ``texts``.  Only these two are shuffled to draw the
    sample.  The smallest hashes are drawn, so the sample depends neither on row
    order nor on how often a text is repeated.  ``per_label`` is their number, for
    all labels or each; ``value`` is what to return of a text (all of it by
    default) and may use ``hash``.
    """
    wanted = F.lit(per_label) if isinstance(per_label, int) else F.create_map(
        *[F.lit(x) for pair in per_label.items() for x in pair])[F.col("label")]
    most = per_label if isinstance(per_label, int) else max(per_label.values())
    part = F.pmod("hash", F.lit(PARTS))
    drawn = labelled.where("label IS NOT NULL").select("label", "hash").distinct()
    for group, enough in ((["label", part], F.lit(most)), (["label"], wanted)):  # a label's rows never meet in one task
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        drawn = drawn.withColumn("rank", rank).where(F.col("rank") <= enough).drop("rank")
    # At most ``most`` rows per label, so small enough to send to every task.
    found = texts.where("text IS NOT NULL").withColumn("hash", F.xxhash64("text")).join(F.broadcast(drawn), "hash")
    return (found.groupBy("label", "hash").agg(F.min(F.col("text") if value is None else value).alias("value"))
            .orderBy("label", "hash").collect())
