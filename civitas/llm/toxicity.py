"""Toxicity scores from averaged subword embeddings.

A text is the bag of its different words' character n-grams, with the word's
edges marked.  Each n-gram has a vector (hashed into a fixed number of rows),
the vectors are averaged, and a linear softmax reads the average (Joulin,
Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text
classification", 2016).  Vectors and softmax are trained together by gradient
steps in numpy.  A misspelt or inflected insult shares most n-grams with
the known one, so it scores although it was never seen.

After training, the softmax of an average is the average of one number per
n-gram, so scoring looks up one number per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.language import letters_of
from civitas.llm.samples import draw_texts
from civitas.llm.texts import add_text_columns

GRAMS = (3, 4, 5, 6)
#: Silent n-grams added to every text, so that a handful of words is no proof.
SILENT = 1000
ROW_BITS = 18
#: N-grams that tell the labels apart by less than this are left out.
WEAK = 0.1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def subwords(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the n-grams of each text's different words, and their texts.

    N-grams are of bytes.  A space, which stands for a word's edge, may only be
    their first or last byte.
    """
    words = [f" {' '.join(dict.fromkeys(letters_of(t).split()))} ".encode() for t in texts]
    raw = np.frombuffer(b"".join(words), np.uint8)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(w) for w in words])
    spaces = np.concatenate([[0], np.cumsum(raw == 32)])
    rows, owners = [], []
    hashes = raw.astype(np.uint64)
    for n in range(2, max(GRAMS) + 1):
        hashes = hashes[:-1] * np.uint64(0x100000001B3) ^ raw[n - 1:]
        if n in GRAMS and len(hashes):
            inside = spaces[n - 1:n - 1 + len(hashes)] == spaces[1:1 + len(hashes)]
            rows.append((hashes[inside] * _SPREAD >> np.uint64(64 - ROW_BITS)).astype(np.int32))
            owners.append(text_of[:len(hashes)][inside])
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(rows), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """One number per n-gram row, and the score's offset."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int], *, size: int = 8, steps: int = 400, batch: int = 64,
            rate: float = 0.5, doubt: float = 30, seed: int = 0) -> ToxicityModel:
        """Train vectors and softmax together with Adagrad steps.

        An n-gram enters with a strength that follows how unevenly the labels
        use it; ``doubt`` texts of the usual mix are added to its counts, so that
        rare ones stay weak.  This keeps chance patterns of small samples out.
        """
        rng = np.random.default_rng(seed)
        bags, texts_with = [], np.zeros((2, 1 << ROW_BITS))
        for text, label in zip(texts, labels):
            rows, counts = np.unique(subwords([text])[0], return_counts=True)
            texts_with[label, rows] += 1
            bags.append((rows, counts / (counts.sum() + SILENT)))
        usual = np.bincount(labels, minlength=2)[:, None] / max(len(labels), 1) * doubt + 1e-9
        odds = np.log((texts_with + usual) / usual)
        tell = ((odds[1] - odds[0]) * np.abs(odds[1] - odds[0])).astype(np.float32)
        tell[np.abs(tell) < WEAK] = 0
        bags = [(rows[tell[rows] != 0], (share * tell[rows]).astype(np.float32)[tell[rows] != 0]) for rows, share in bags]
        y = np.array(labels, np.float32)
        vectors = np.zeros((1 << ROW_BITS, size), np.float32)  # an unseen n-gram says nothing
        softmax = rng.normal(0, 1, (size, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        seen_v, seen_s, seen_b = np.full(len(vectors), 1e-8, np.float32), 1e-8, 1e-8
        epochs = -(-steps * batch // max(len(bags), 1)) if len(set(labels)) > 1 else 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                rows = np.concatenate([bags[i][0] for i in chosen])
                share = np.concatenate([bags[i][1] for i in chosen])
                owner = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
                mean = np.stack([np.bincount(owner, share * vectors[rows, k], len(chosen)) for k in range(size)], 1)
                logits = mean @ softmax + bias
                p = np.exp(logits - logits.max(1, keepdims=True))
                error = p / p.sum(1, keepdims=True) - np.stack([1 - y[chosen], y[chosen]], 1)
                back = error @ softmax.T
                touched, at = np.unique(rows, return_inverse=True)
                step = np.stack([np.bincount(at, share * back[owner, k], len(touched)) for k in range(size)], 1)
                seen_v[touched] += (step ** 2).mean(1)
                vectors[touched] -= rate * step / np.sqrt(seen_v[touched])[:, None]
                turn = mean.T @ error
                seen_s, seen_b = seen_s + (turn ** 2).mean(), seen_b + (error.sum(0) ** 2).mean()
                softmax -= rate * turn / np.sqrt(seen_s)
                bias -= rate * error.sum(0) / np.sqrt(seen_b)
        return cls(tell * (vectors @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0]))

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of being toxic, for each text."""
        rows, owner = subwords(texts)
        sums = np.bincount(owner, self.weights[rows], len(texts))
        logits = self.bias + sums / (np.bincount(owner, minlength=len(texts)) + SILENT)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", toxic_texts: int = 1600, clean_texts: int = 6000,
                 max_chars: int = 50_000) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks 1 or 0.

    At most ``toxic_texts`` and ``clean_texts`` different texts are drawn, none
    longer than ``max_chars``.  Documents without a text or label teach nothing;
    with one label or none, every text scores 0.5.
    """
    docs = docs.select(doc_id, F.col(text).alias("text")).where(F.length("text") <= max_chars)
    marks = labels.select(doc_id, F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    hashed = docs.select(doc_id, F.xxhash64("text").alias("hash")).join(marks, doc_id)
    drawn = draw_texts(hashed, docs.select("text"), {0: clean_texts, 1: toxic_texts})
    return ToxicityModel.fit([r.value.encode() for r in drawn], [r.label for r in drawn])


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, *, text: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document.

    Input columns of these names are replaced.  A null or empty text has no
    n-grams and gets the model's score for nothing said.
    """
    shared = spark.sparkContext.broadcast(model)
    fields = [T.StructField("score", T.DoubleType())]
    scored = add_text_columns(docs.drop("predicted"), text, fields,
                              lambda texts, _: [pa.array(shared.value.scores(texts))])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    The documents whose id has a CRC-32 that leaves 2 when divided by 4 are
    held out.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs.where(~held_out), labels)
    return score_toxicity(spark, docs.withColumn("held_out", held_out), model).drop("text")
