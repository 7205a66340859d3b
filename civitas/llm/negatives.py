"""Hard negatives for training embedding models.

An anchor's positives are the nearest rows of its own label.  A hard negative is
a row of another label that scores almost as high as a positive, but not so high
that its label is in doubt: its score lies in a window set by the positive's.

The work has two parts:

1. Blocks of anchors meet blocks of rows, each pair of blocks in one task.  Every
   task keeps only what can be among the first positives of an anchor, and then
   among the first negatives of a window.  No list of all pairs is ever written.
2. A secondary sort brings the scores that are left in order: one shuffle by
   anchor, sorted within the partitions by (anchor, descending score, id).  An
   iterator reads the sorted scores as a stream.  A positive opens its window, and
   the negatives that follow fall into the open windows.  Only the open windows
   are in memory, not the rows of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.session import work_dir

#: Anchors and rows that meet in one task.
ANCHOR_BLOCK = 8192
ROW_BLOCK = 16_384
#: Scores that a task holds at once.
SCORES = 1 << 21
LARGEST = np.iinfo(np.int64).max
FOUND = "anchor_id long, id long, score long"


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond the range of a long are held to it."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    size = float(np.abs(left.astype(np.float64)).max()) * float(np.abs(right.astype(np.float64)).max())
    if size * left.shape[1] < 2 ** 53:  # doubles are exact up to here
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return np.clip(left.astype(object) @ right.T.astype(object), -LARGEST, LARGEST).astype(np.int64)


def _by_length(table: pa.Table, scale: int) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """The rows of each vector length in order of id, with their scaled, rounded-down components."""
    table = table.sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    for length in np.unique(lengths):
        rows = table.filter(pa.array(lengths == length))
        parts = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.clip(np.floor(parts * scale), -2.0 ** 62, 2.0 ** 62).astype(np.int64)
        yield length, rows, whole.reshape(len(rows), length)


def _first(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order of the rows by owner, then best score, then smallest id."""
    return np.lexsort((ids, -scores, owner))


def _rank(owner: np.ndarray) -> np.ndarray:
    """Position from 0 of each row among those of its owner, which lie together."""
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
    return np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))


def _best_positives(scores: np.ndarray, same: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first ``count`` rows marked in ``same`` for each anchor; columns are in order of id."""
    marked = np.where(same, scores, -LARGEST - 1)
    if marked.shape[1] > count:
        same = same & (marked >= np.partition(marked, -count, axis=1)[:, -count, None])
    owner, column = np.nonzero(same)
    order = _first(owner, scores[owner, column], column)
    order = order[_rank(owner[order]) < count]
    return owner[order], column[order]


def _best_negatives(scores: np.ndarray, other: np.ndarray, low: np.ndarray, high: np.ndarray,
                    count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows among the first ``count`` of any window of their anchor."""
    owner, column = np.nonzero(other & (scores >= low.min(1)[:, None]) & (scores <= high.max(1)[:, None]))
    order = _first(owner, scores[owner, column], column)
    owner, column = owner[order], column[order]
    found = scores[owner, column]
    kept = np.zeros(len(owner), bool)
    for window in range(low.shape[1]):
        inside = np.flatnonzero((found >= low[owner, window]) & (found <= high[owner, window]))
        kept[inside[_rank(owner[inside]) < count]] = True
    return owner[kept], column[kept]


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, scale: int,
          choose: Callable[[np.ndarray, np.ndarray, list], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Score every block of anchors against every block of rows and return what ``choose`` keeps.

    ``choose`` gets a matrix of scores, one line per anchor, a mask of the pairs
    that share a label, and what the column ``scores`` says of the anchors.
    """
    at_once = SCORES
    blocks, ranges = max(-(-n_anchors // ANCHOR_BLOCK), 1), max(-(-n_rows // ROW_BLOCK), 1)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    both = (rows.select("id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"),
                        part(ranges).alias("range"), every(blocks).alias("block"))
            .unionByName(anchors.select("id", "label", "vector", "scores",
                                        every(ranges).alias("range"), part(blocks).alias("block"))))

    def compare(table: pa.Table) -> pa.Table:
        asked = pc.is_valid(table["scores"])
        questions = {n: rest for n, *rest in _by_length(table.filter(asked), scale)}
        found = [pa.table({"anchor_id": [], "id": [], "score": []}, schema=schema)]
        for length, all_rows, components in _by_length(table.filter(pc.invert(asked)), scale):
            if length not in questions:
                continue
            anchor_rows, wanted = questions[length]
            ids, labels = all_rows["id"].to_numpy(), all_rows["label"].to_numpy()
            step = max(at_once // len(ids), 1)
            for start in range(0, len(wanted), step):
                few = anchor_rows.slice(start, step)
                names = few["id"].to_numpy()
                scores = inner_products(wanted[start:start + step], components)
                same = few["label"].to_numpy()[:, None] == labels
                owner, column = choose(scores, same, names[:, None] == ids, few["scores"].to_pylist())
                found.append(pa.table([names[owner], ids[column], scores[owner, column]], schema=schema))
        return pa.concat_tables(found)

    schema = pa.schema([("anchor_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
    return both.repartition(3 * blocks * ranges, "block", "range").groupBy("block", "range").applyInArrow(compare, FOUND)


def _fill_windows(batches: Iterator[pa.RecordBatch], count: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    """Read sorted scores as a stream and return each negative that falls into an open window."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for owner, other, row, score in zip(*[batch.column(n).to_pylist() for n in ("anchor_id", "other", "id", "score")]):
            if owner != anchor:
                anchor, windows = owner, []
            if not other:
                windows.append([row, score, 0])
                continue
            for window in windows:
                positive, near, filled = window
                if filled < count and least * near <= 100 * score <= most * near:
                    window[2] += 1
                    out.append((anchor, positive, filled + 1, row, near, score))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(NEGATIVES, columns)], names=NEGATIVES)


NEGATIVES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, *, row_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """The first ``negatives`` hard negatives of every anchor and each of its first ``positives`` positives.

    ``anchors`` marks the rows to search for.  A component x counts as
    floor(scale * x), and a score is the inner product of two such vectors.  Higher
    scores come first, ties by smaller id.  Negatives score from ``least`` to
    ``most`` percent of the positive.  All fitting rows are returned where there are
    fewer.

    Rows without id, label or vector, or with a null or non-finite component, take
    no part.  An id counts once: where rows repeat it, the smallest label and vector
    stand for it.  Vectors of different lengths do not meet.  Other columns of the
    input are ignored.
    """
    if not 0 <= least <= most <= 100:
        raise ValueError("least and most are percentages, in this order")
    folder = work_dir(spark, "hard_negatives")
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    (vectors.select(F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                    F.coalesce(anchors, F.lit(False)).alias("anchor"))
     .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(~unusable)
     .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
     .select("id", "row.*", "anchor").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    asked = rows.where("anchor").select("id", "label", "vector")
    sizes = rows.count(), asked.count()

    nearest = _meet(rows, asked.withColumn("scores", F.array().cast("array<long>")), *sizes, scale,
                    lambda scores, same, itself, _: _best_positives(scores, same & ~itself, positives))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    nearest.withColumn("place", place).where(F.col("place") <= positives).drop("place").write.parquet(f"{folder}/positives")
    opening = spark.read.parquet(f"{folder}/positives")

    def in_windows(scores: np.ndarray, same: np.ndarray, itself: np.ndarray, near: list) -> tuple[np.ndarray, np.ndarray]:
        low = np.array([[-(-least * s // 100) for s in row] + [LARGEST] * (positives - len(row)) for row in near])
        high = np.array([[most * s // 100 for s in row] + [-LARGEST] * (positives - len(row)) for row in near])
        return _best_negatives(scores, ~same, low, high, negatives)

    windows = opening.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))
    near_misses = _meet(rows, asked.join(windows, "id"), *sizes, scale, in_windows)
    # At equal scores a positive comes first, so that its window is open.
    order = ["anchor_id", F.desc("score"), "other", "id"]
    return (opening.withColumn("other", F.lit(False)).unionByName(near_misses.withColumn("other", F.lit(True)))
            .repartition("anchor_id").sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _fill_windows(batches, negatives, least, most),
                        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
