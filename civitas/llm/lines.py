"""Removal of lines that repeat across documents.

Two Bloom filters tell which lines may repeat: the first takes the hash of
every line of a document, the second those that the first had already seen.
Each task builds its own pair over its share of the documents; the pairs are
merged by segment (a hash is "seen twice" if two tasks saw it once, or one
task saw it twice).  A line outside the second filter is unique for certain,
and on ordinary text that is most lines.  Only the remaining suspects are
shuffled, as 16-byte digests, to confirm the repeat exactly and to find the
first document that holds the line.

The filters' size follows the number of lines up to ``max_filter_bytes``.
Beyond it they let more unique lines through to the exact step, which costs
shuffle volume and never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.texts import add_text_columns, free_name, slices
from civitas.session import work_dir

SEGMENT_BYTES = 1 << 15
#: A task reads at least this many times the size of the filters it sends on.
READ_PER_FILTER = 16


def line_key(line: bytes) -> bytes:
    """A line without outer ASCII white space, with A-Z lower-cased."""
    return line.strip().lower()


def distinct_keys(text: bytes, min_chars: int) -> set[bytes]:
    """The keys of a text's lines that have at least ``min_chars`` code points."""
    keys = {key for line in text.split(b"\n") if len(key := line_key(line)) >= min_chars}
    return {k for k in keys if len(k) >= 4 * min_chars or len(k.decode(errors="replace")) >= min_chars}


def _places(bits: np.ndarray, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two bits of each hash, as byte numbers and masks."""
    last = np.uint64(len(bits) * 8 - 1)
    return [((at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
            for at in (hashes & last, (hashes >> np.uint64(32)) & last)]


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    (a, x), (b, y) = _places(bits, hashes)
    return (bits[a] & x > 0) & (bits[b] & y > 0)


def _put(bits: np.ndarray, hashes: np.ndarray) -> None:
    for at, bit in _places(bits, hashes):
        np.bitwise_or.at(bits, at, bit)


def see(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Enter hashes into the first filter, and into the second if already there."""
    hashes, times = np.unique(hashes, return_counts=True)
    _put(twice, hashes[(times > 1) | _holds(once, hashes)])
    _put(once, hashes)


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64)


def _filter_segments(docs: DataFrame, text: str, min_chars: int, n_bytes: int) -> DataFrame:
    """The merged second filter, one row per segment with a bit set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            for _, texts in slices(batch, text):
                see(*filters, _hashes([k for t in texts if t for k in distinct_keys(t, min_chars)]))
        for start in range(0, n_bytes, SEGMENT_BYTES):
            once, twice = filters[:, start:start + SEGMENT_BYTES]
            if once.any():
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([start // SEGMENT_BYTES], pa.int32()),
                    "once": [zlib.compress(once.tobytes(), 1)], "twice": [zlib.compress(twice.tobytes(), 1)]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once = np.zeros(min(n_bytes, SEGMENT_BYTES), np.uint8)
        twice = once.copy()
        for a, b in zip(rows["once"], rows["twice"]):
            a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
            twice |= b | (once & a)
            once |= a
        return pd.DataFrame({"segment": rows["segment"][:1], "twice": [zlib.compress(twice.tobytes(), 1)]})

    parts = docs.select(text).mapInArrow(build, "segment int, once binary, twice binary")
    return parts.groupBy("segment").applyInPandas(merge, "segment int, twice binary")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = 10, max_filter_bytes: int = 1 << 26) -> DataFrame:
    """Keep each repeated line only in the smallest document that holds it.

    Lines are split at ``\\n`` and compared without outer ASCII white space and
    ASCII case.  A line of at least ``min_chars`` code points that occurs in
    several documents loses all its lines except in the document with the
    smallest id.  Repeats inside one document stay.

    ``text`` is rewritten; ``n_lines`` (before) and ``n_dropped`` are added and
    replace input columns of these names.  A null text stays null and counts
    as one empty line.  Rows of one id are one document.  Rows without an id
    are kept as they are and don't make a line repeated.
    """
    run = work_dir(spark, "repeated_lines")
    named = docs.where(F.col(doc_id).isNotNull())
    raw = F.col(text).cast("binary")
    lines, size = docs.agg(F.sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1),
                           F.sum(F.octet_length(raw))).first()
    n_bytes = 1 << 12
    while n_bytes < min(lines or 0, max_filter_bytes):
        n_bytes *= 2
    tasks = int((size or 0) // (READ_PER_FILTER * n_bytes)) + 1
    segments = _filter_segments(named.coalesce(tasks), text, min_chars, n_bytes)
    bits = np.zeros(n_bytes, np.uint8)
    for row in segments.toLocalIterator():
        part = np.frombuffer(zlib.decompress(row.twice), np.uint8)
        bits[row.segment * SEGMENT_BYTES:][:len(part)] = part
    repeated = spark.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                keys = [(k, i) for i, t in enumerate(texts) if t for k in distinct_keys(t, min_chars)]
                found = [keys[i] for i in np.flatnonzero(_holds(repeated.value, _hashes([k for k, _ in keys])))]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc").take(pa.array([i for _, i in found], pa.int64())),
                    pa.array([blake2b(k, digest_size=16).digest() for k, _ in found], pa.binary())], names=["doc", "line"])

    id_type = docs.schema[doc_id].dataType
    (named.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
     .mapInArrow(suspects, T.StructType([T.StructField("doc", id_type), T.StructField("line", T.BinaryType())]))
     .write.parquet(f"{run}/suspects"))
    found = spark.read.parquet(f"{run}/suspects")
    (found.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
     .where("first < last").select("line", "first").write.parquet(f"{run}/repeated"))
    firsts = spark.read.parquet(f"{run}/repeated")
    key, gone = free_name(docs, "dropped_from"), free_name(docs, "dropped_lines")
    drops = (found.join(firsts, "line").where("doc > first")
             .groupBy(F.col("doc").alias(key)).agg(F.collect_set("line").alias(gone)))

    def rewrite(texts: list[bytes | None], rows: pa.RecordBatch) -> list[pa.Array]:
        kept, counts, dropped = [], [], []
        for value, digests in zip(texts, rows.column(gone).to_pylist()):
            before = (value or b"").split(b"\n")
            after = before
            if digests:
                digests = set(digests)
                after = [x for x in before if len(x) < min_chars
                         or blake2b(line_key(x), digest_size=16).digest() not in digests]
            kept.append(value if len(after) == len(before) else b"\n".join(after))
            counts.append(len(before))
            dropped.append(len(before) - len(after))
        return [pa.array(kept, pa.binary()).cast(pa.string(), safe=False), pa.array(counts, pa.int64()),
                pa.array(dropped, pa.int64())]

    joined = docs.join(drops.hint("shuffle_hash"), F.col(doc_id) == F.col(key), "left").drop(key)
    out = add_text_columns(joined, text, [T.StructField(text, T.StringType()), T.StructField("n_lines", T.LongType()),
                                          T.StructField("n_dropped", T.LongType())], rewrite)
    return out.select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(spark, docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
