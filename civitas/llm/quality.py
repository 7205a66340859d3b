"""Document quality learned from preference pairs.

The Bradley-Terry model gives every text a worth and explains each preference by
the difference of two worths: the chance that text a is preferred to text b is
the logistic function of worth(a) - worth(b) (Bradley and Terry, "Rank analysis
of incomplete block designs", 1952).  Here a text's worth is a weighted sum of
its features, so the weights are fitted by logistic loss on the feature
differences of pairs of a good and a bad text.

All labelled texts are compared.  They are dealt into groups, and in a group every
good text meets every bad one.  The work so grows with the number of texts, and not
with its square.

Worths have no zero of their own.  The cut between keeping and dropping a text is
therefore a quantile of the worths of the labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.texts import add_text_columns
from civitas.session import work_dir

FEATURES = ("capitals", "digits", "punctuation", "symbols", "spacing", "word length", "words of one sign",
            "words said again", "repeated lines", "short lines")
#: Distances at which a word that is said again counts.
NEAR = range(1, 6)
#: The score of a text whose worth is at the cut.
CUT_SCORE = 0.7
#: Texts in a group, and how many of each label it should hold at least.
GROUP_TEXTS, LEAST_OF_LABEL = 1000, 32

_SIGNS = np.full(256, 1)  # letters; the bytes of other scripts count as such
_SIGNS[:128] = 4
_SIGNS[ord("a"):ord("z") + 1] = 1
_SIGNS[ord("A"):ord("Z") + 1] = 0
_SIGNS[ord("0"):ord("9") + 1] = 2
_SIGNS[list(b".,;:'\"-?()")] = 3
_SIGNS[list(b" \t\r\n\v\f")] = 5


def text_features(text: bytes | None) -> np.ndarray:
    """A number from 0 to 1 for each of ``FEATURES``; all zero for a text without words.

    None grows with the length of the text alone.
    """
    words = (text or b"").split()
    if not words:
        return np.zeros(len(FEATURES))
    capitals, small, digits, stops, symbols, spaces = np.bincount(
        _SIGNS[np.frombuffer(text, np.uint8)], minlength=6).tolist()
    shown = capitals + small + digits + stops + symbols
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.sqrt([
        capitals / max(capitals + small, 1),
        digits / shown,
        stops / shown,
        symbols / shown,
        spaces / len(text),
        min(shown / len(words) / 20, 1),
        sum(len(w) == 1 and not w.isalnum() for w in words) / len(words),
        max(sum(map(eq, words, words[distance:])) for distance in NEAR) / len(words),
        1 - len(set(lines)) / len(lines),
        (len(lines) - 1) / len(words),
    ])


def compare(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all pairs of a good and a bad text, given their features: the number
    of pairs, the slope of the logistic loss and its second derivatives, in a row."""
    wrong = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -50, 50)))  # the chance of the opposite preference
    slope = bad.T @ wrong.sum(0) - good.T @ wrong.sum(1)
    doubt = wrong * (1 - wrong)
    mixed = good.T @ doubt @ bad
    bend = (good.T * doubt.sum(1)) @ good + (bad.T * doubt.sum(0)) @ bad - mixed - mixed.T
    return np.concatenate([[wrong.size], slope, bend.ravel()])


def fit_weights(compared: Callable[[np.ndarray], np.ndarray], steps: int = 30, ridge: float = 1e-4) -> np.ndarray:
    """The weights of least loss, by Newton steps; ``compared`` gives the sums of :func:`compare` for some weights.

    ``ridge`` keeps weights finite when some features tell all pairs apart.
    """
    size = len(FEATURES)
    weights = np.zeros(size)
    for _ in range(steps):
        pairs, *sums = compared(weights)
        slope, bend = np.array(sums[:size]) / pairs, np.array(sums[size:]).reshape(size, size) / pairs
        step = np.linalg.solve(bend + ridge * np.eye(size), slope + ridge * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class QualityModel:
    """The weight of each feature, and the worth from which texts are kept."""

    weights: np.ndarray
    cut: float

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int], *, steps: int = 30, ridge: float = 1e-4) -> QualityModel:
        """Fit the weights to all pairs of a good and a bad text of a small collection.

        The cut leaves as many of the texts below it as are labelled bad.
        """
        features = np.stack([text_features(t) for t in texts]) if texts else np.zeros((0, len(FEATURES)))
        good, bad = (features[np.array(labels, int) == label] for label in (1, 0))
        if not len(good) or not len(bad):
            return cls(np.zeros(len(FEATURES)), 0.0)
        weights = fit_weights(lambda w: compare(good, bad, w), steps, ridge)
        worths = np.sort(features @ weights)
        return cls(weights, float(worths[len(bad) - 1:len(bad) + 1].mean()))

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The chance of being preferred to a text that ``CUT_SCORE`` sets at the cut; 0 for a text without words."""
        if not texts:
            return np.zeros(0)
        features = np.stack([text_features(t) for t in texts])
        above = features @ self.weights - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return np.where(features.any(1), 1 / (1 + np.exp(-np.clip(above, -50, 50))), 0.0)


def _compare_groups(groups: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The sums of :func:`compare` over all groups, each a row with the features of its good and bad texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) + len(weights) ** 2)
        for batch in batches:
            for row in range(batch.num_rows):
                good, bad = (batch.column(name)[row].values.flatten().to_numpy().reshape(-1, len(weights))
                             for name in ("good", "bad"))
                total += compare(good, bad, weights)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "value"])

    sums = groups.select("good", "bad").mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def _cut_above(rows: DataFrame, below: int) -> float:
    """A number with the ``below`` smallest values of the column ``worth`` under it, halfway to the next."""
    low, high = rows.agg(F.min("worth"), F.max("worth")).first()
    rank = below - 1
    while low < high:  # count the values in a thousand parts, then look into the one that holds the rank
        part = F.floor((F.col("worth") - low) / (high - low) * 1000)
        for r in rows.where(F.col("worth").between(low, high)).groupBy(part.alias("part")).agg(
                F.count("*").alias("n"), F.min("worth").alias("low"), F.max("worth").alias("high")).orderBy("part").collect():
            if rank < r.n:
                low, high = r.low, r.high
                break
            rank -= r.n
    up_to, following = rows.agg(F.count_if(F.col("worth") <= low), F.min(F.when(F.col("worth") > low, F.col("worth")))).first()
    return low if up_to > below else (low + following) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Train on all documents that ``labels`` marks 1 (good) or 0 (bad).

    Documents without a text or label teach nothing; with one label or none, every
    text with words scores ``CUT_SCORE``.  Texts of a rare label are compared in
    several groups, so that no group lacks them.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality")
    marks = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    kind = T.StructField("features", T.ArrayType(T.DoubleType()))
    described = add_text_columns(texts, "text", [kind], lambda found, _: [
        pa.array([text_features(t) for t in found], pa.list_(pa.float64()))]).drop("text")
    described.join(marks, "id").write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(len(FEATURES)), 0.0)
    groups = math.ceil(sum(counts.values()) / GROUP_TEXTS)
    copies = {k: min(math.ceil(LEAST_OF_LABEL * groups / n), groups) for k, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    (rows.withColumn("copy", copy).groupBy(((F.pmod(F.xxhash64("id"), F.lit(groups)) + F.col("copy")) % groups).alias("group"))
     .agg(*[F.collect_list(F.when(F.col("label") == k, F.col("features"))).alias(name) for k, name in ((1, "good"), (0, "bad"))])
     .write.parquet(f"{folder}/groups"))
    dealt = spark.read.parquet(f"{folder}/groups")
    weights = fit_weights(lambda w: _compare_groups(dealt, w))
    worth = sum(F.col("features")[i] * float(w) for i, w in enumerate(weights))
    return QualityModel(weights, _cut_above(rows.select(worth.alias("worth")), counts[0]))


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel, *, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``CUT_SCORE`` on) to every document.

    Input columns of these names are replaced.  A null text, or one without
    words, scores 0.
    """
    shared = spark.sparkContext.broadcast(model)
    fields = [T.StructField("score", T.DoubleType())]
    scored = add_text_columns(docs.drop("predicted"), text, fields,
                              lambda texts, _: [pa.array(shared.value.scores(texts))])
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels.

    The documents whose id has a CRC-32 that leaves 2 when divided by 4 are
    held out.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs.where(~held_out), labels)
    return score_quality(spark, docs.withColumn("held_out", held_out), model).drop("text")
