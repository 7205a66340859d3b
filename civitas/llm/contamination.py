"""Benchmark decontamination by winnowed word fingerprints.

A benchmark item leaks into a document when a window of ``window`` consecutive
item words occurs in it (an item with fewer words is one window).  Every
k-gram of words is hashed, and of each ``window - k + 1`` neighbouring k-grams
only the smallest hash is kept (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003).  The choice depends on the window's own words only, so both
texts keep the same fingerprint of every shared window and none is missed.  A
shared fingerprint is extended to the windows around it.  Those that occur in an
item as a whole are hits; overlapping ones together cover any longer shared span.
The work grows with the words of a text, also where a text and an item repeat one
word throughout.

The benchmark is the small side.  Its items are dealt into blocks of bounded
size; each block's fingerprints are sent to the tasks that read the documents,
so documents are never shuffled.  More blocks mean more passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.texts import add_text_columns, free_name
from civitas.session import work_dir

GRAM = 7
BLOCK_BYTES = 32 << 20
CHUNK = 1 << 20

# Bytes of words after lower-casing A-Z: digits, letters and everything that
# is not ASCII.  Other bytes map to zero.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_STEPS = [np.uint64(pow(_STEP, i, 1 << 64)) for i in range(64)]
_powers: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the start offset of every word of ``text``.

    A word's hash is the difference of two prefix sums over its bytes, so no
    word is handled by itself.  Long texts go in chunks that end between words.
    """
    hashes, offsets, at = [], [], 0
    while at < len(text):
        end = min(at + CHUNK, len(text))
        raw = np.frombuffer(text, np.uint8, end - at, at)
        if end < len(text):
            gaps = np.flatnonzero(~_IS_WORD[raw])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word longer than a chunk
                rest = np.flatnonzero(~_IS_WORD[np.frombuffer(text, np.uint8, -1, at)])
                end = at + int(rest[0]) + 1 if len(rest) else len(text)
            raw = np.frombuffer(text, np.uint8, end - at, at)
        if len(_powers.get("up", ())) < len(raw) + 1:
            size = max(CHUNK, len(raw)) + 1
            _powers.update(up=_power_table(_BASE, size), down=_power_table(_INVERSE, size))
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = _IS_WORD[raw]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_LOWER[raw] + np.uint64(1)) * _powers["up"][:len(raw)], out=sums[1:])
        hashes.append(_mix((sums[ends] - sums[starts]) * _powers["down"][starts] + (ends - starts).astype(np.uint64)))
        offsets.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def texts_to_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words begin
    (one entry more than texts)."""
    joined = b"\n".join(t or b"" for t in texts)
    hashes, offsets = word_hashes(joined)
    text_starts = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return hashes, np.searchsorted(offsets, text_starts)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    span = 1
    while span < width:
        by = min(span, width - span)
        values = pick(values[:-by], values[by:]) if by else values
        span += by
    return values


def fingerprints(words: np.ndarray, bounds: np.ndarray, window: int, gram: int = GRAM
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that winnowing keeps.

    All k-grams equal to their window's smallest are kept, so ties need no rule.
    """
    n = len(words)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = words[:n - gram + 1].copy()
    for j in range(1, gram):
        grams += words[j:n - gram + 1 + j] * _STEPS[j]
    grams |= np.uint64(1)
    width = window - gram + 1
    lowest = _sliding(grams, width, np.minimum)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lowest = np.where(text_of[:n - window + 1] == text_of[window - 1:], lowest, 0)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, width, np.maximum) == grams)
    return at, grams[at]


@dataclass
class Index:
    """Fingerprints of one block of benchmark items."""

    window: int
    items: np.ndarray      # id of each item
    prints: np.ndarray     # sorted different fingerprint hashes
    windows: dict          # word count -> (sorted hashes, item numbers) of the windows of so many words

    @classmethod
    def build(cls, items: list[tuple[int, bytes | None]], window: int) -> Index:
        ids = np.array([i for i, _ in items], np.int64)
        words, bounds = texts_to_words([t for _, t in items])
        sizes = np.diff(bounds)
        windows = {}
        for n in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            # All windows of longer items; a shorter item is one window.
            own = np.flatnonzero(sizes >= window if n == window else sizes == n)
            counts = sizes[own] - n + 1
            starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[own], counts)
            found = np.unique(np.rec.fromarrays([_window_hashes(words, starts, n), np.repeat(own, counts)]))
            windows[n] = (found["f0"].copy(), found["f1"].copy())
        return cls(window, ids, np.unique(fingerprints(words, bounds, window)[1]), windows)


def _window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for j in range(size):
        total += words[starts + j] * _STEPS[j]
    return total


def _known(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _matches(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (value, table entry) of equal hashes; ``table`` is sorted."""
    low = np.searchsorted(table, values, "left")
    known = np.flatnonzero(table[np.minimum(low, len(table) - 1)] == values) if len(table) else low[:0]
    count = np.searchsorted(table, values[known], "right") - low[known]
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(known, count), np.repeat(low[known], count) + inside


def find_hits(index: Index, words: np.ndarray, bounds: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside an occurring window, and which (text, item)
    pairs occur, as rows of two numbers."""
    delta = np.zeros(len(words) + 1, np.int64)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = [np.zeros((0, 2), np.int64)]

    def mark(starts: np.ndarray, hashes: np.ndarray, size: int) -> None:
        """Note the windows that occur in items; repeats within a text are looked up once."""
        table, items = index.windows[size]
        inside = _known(table, hashes)
        inside[inside] = text_of[starts[inside]] == text_of[starts[inside] + size - 1]
        starts, hashes = starts[inside], hashes[inside]
        np.add.at(delta, starts, 1)
        np.add.at(delta, starts + size, -1)
        once = np.unique(np.rec.fromarrays([text_of[starts], hashes]))
        text, entry = _matches(table, once["f1"].copy())
        pairs.append(np.stack([once["f0"][text], items[entry]], 1))

    if index.window in index.windows:
        at, prints = fingerprints(words, bounds, index.window)
        at = at[_known(index.prints, prints)]
        around = np.zeros(len(words) + 1, np.int64)
        np.add.at(around, np.maximum(at - (index.window - GRAM), 0), 1)
        np.add.at(around, at + 1, -1)
        starts = np.flatnonzero(np.cumsum(around)[:max(len(words) - index.window + 1, 0)] > 0)
        mark(starts, _window_hashes(words, starts, index.window), index.window)

    sums = np.zeros(len(words), np.uint64)
    for n in range(1, max((n for n in index.windows if n < index.window), default=0) + 1):
        sums = sums[:len(words) - n + 1]
        if not len(sums):
            break
        sums = sums + words[n - 1:] * _STEPS[n - 1]
        if n in index.windows:
            mark(np.arange(len(sums)), sums, n)
    return np.cumsum(delta[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def mark_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       words_per_hit: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to every document the benchmark items that occur in it.

    New columns: ``n_words``, ``n_hit`` (words inside an occurring window),
    ``item_ids`` (sorted numbers of the items) and ``contaminated`` (some word
    is hit, and at least one word in ``words_per_hit``).  Input columns
    of these names are replaced; all others stay.

    A null or empty text has no words and is clean.  Items without words, a
    null text or a null id occur nowhere.  Repeated documents are each marked;
    repeated items count once.  An empty benchmark leaves every document clean.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text")
                             ).where("id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = int(size // block_bytes) + 1
    bits, found = free_name(docs, "hit_bits"), "item_ids"
    docs = docs.drop(found)
    run = work_dir(spark, "contamination") if n_blocks > 1 else None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).distinct().collect()
        index = spark.sparkContext.broadcast(Index.build([(r.id, bytes(r.text)) for r in rows], window))
        docs = _mark_block(docs, text, index, bits, found, block > 0)
        if block < n_blocks - 1:
            docs.write.parquet(f"{run}/{block}")
            docs = spark.read.parquet(f"{run}/{block}")
    hit = F.col("n_hit")
    return (docs.withColumn("n_hit", F.col(bits)["n"]).drop(bits)
            .withColumn("contaminated", (hit > 0) & (hit * words_per_hit >= F.col("n_words"))))


def _mark_block(docs: DataFrame, text: str, index, bits: str, found: str, again: bool) -> DataFrame:
    """Mark the hits of one index, joined with those of earlier blocks."""
    hit_type = T.StructType([T.StructField("n", T.LongType()), T.StructField("words", T.BinaryType())])
    fields = [T.StructField("n_words", T.LongType()), T.StructField(bits, hit_type),
              T.StructField(found, T.ArrayType(T.LongType()))]
    arrow_hit = pa.struct([("n", pa.int64()), ("words", pa.binary())])

    def mark(texts: list[bytes | None], rows: pa.RecordBatch) -> list[pa.Array]:
        words, bounds = texts_to_words(texts)
        hit, pairs = find_hits(index.value, words, bounds)
        ids = rows.column(found).to_pylist() if again else [[] for _ in texts]
        earlier = rows.column(bits).to_pylist() if again else None
        for doc, item in pairs.tolist():
            ids[doc].append(int(index.value.items[item]))
        marks = []
        for k in range(len(texts)):
            own = hit[bounds[k]:bounds[k + 1]]
            if again and earlier[k]["n"]:
                own = own | np.unpackbits(np.frombuffer(earlier[k]["words"], np.uint8), count=len(own)).astype(bool)
            marks.append({"n": int(own.sum()), "words": np.packbits(own).tobytes() if own.any() else None})
        return [pa.array(np.diff(bounds), pa.int64()), pa.array(marks, arrow_hit),
                pa.array([sorted(set(x)) for x in ids], pa.list_(pa.int64()))]

    return add_text_columns(docs, text, fields, mark)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark: word and hit counts,
    the number of items found and a digest of their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    listed = F.concat_ws(",", F.array_sort(F.col("item_ids").cast("array<string>")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(listed, 256).alias("items_sha256"), "contaminated")
