"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint bit is the majority vote of that bit over the 64-bit hashes of
all word shingles.  Similar texts get fingerprints a few bits apart.

Pairs within ``t`` bits are found through anchor points (Afrati, Das Sarma,
Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", ICDE
2012).  The anchors are the words of a covering code with radius 1: every
value is an anchor or one bit from one.  A fingerprint's *home* is its nearest
anchor.  It is also copied, as a *guest*, to every anchor within radius plus
threshold; by the triangle inequality that includes the home of every partner.
Homes are compared with guests per anchor, so each partner is met exactly.

Over all 64 bits a code of radius 1 would need too many copies.  The bits are
therefore cut into three parts.  Two fingerprints within ``t`` bits differ by
at most ``t // 3`` in one of them, and each part has its own anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.texts import add_text_columns
from civitas.operators.graph import edge_components
from civitas.session import work_dir

#: First bit and width of the three parts.
PARTS = [(0, 21), (21, 21), (42, 22)]
PAIRS_AT_ONCE = 1 << 21
#: An anchor with more rows than this is compared in several tasks.
ANCHOR_ROWS = 500_000

# The parts of an anchor that a copy goes to.  A crowded anchor has a square of
# parts: homes choose the row, guests the column, and every home meets every
# guest in one part.  Other anchors have one part.
DEAL = """
CASE WHEN parts IS NULL THEN array(struct(0L AS part, home AS home)) ELSE concat(
    transform(sequence(0L, parts - 1), k -> struct(k * parts + own AS part, home AND k = own AS home)),
    CASE WHEN home THEN transform(array_remove(sequence(0L, parts - 1), own), k -> struct(own * parts + k AS part, true AS home))
         ELSE array() END) END"""


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits over the XXH64 hashes (seed 42) of a text's word shingles.

    Words end at ASCII white space and A-Z is lower-cased.  A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    ends = starts[min(shingle, len(words)):] - 1
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:min(at + (1 << 14), n)].tolist(), ends[at:].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add the column ``fingerprint`` (the 64 bits as a long) to the documents."""
    def compute(texts: list[bytes | None], _) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return add_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], compute)


def _syndromes(values: np.ndarray, width: int) -> np.ndarray:
    """Parity checks of the covering code: bit ``i`` adds ``i % 15 + 1``.  All 15
    non-zero checks occur among the bits, hence the covering radius of 1."""
    out = np.zeros(len(values), np.uint64)
    for i in range(width):
        out ^= (values >> np.uint64(i) & np.uint64(1)) * np.uint64(i % 15 + 1)
    return out


def _flips(width: int, distance: int) -> list[np.ndarray]:
    """For each syndrome, the bit patterns of up to ``distance`` bits that lead
    from a value with that syndrome to an anchor."""
    patterns = np.zeros(1, np.uint64)
    for _ in range(distance):
        patterns = np.unique(np.concatenate([patterns] + [patterns ^ np.uint64(1 << i) for i in range(width)]))
    syndromes = _syndromes(patterns, width)
    return [patterns[syndromes == s] for s in range(16)]


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor and home flag of every copy of the fingerprints."""
    rows, cells, homes = [], [], []
    for part, (start, width) in enumerate(PARTS):
        values = prints >> np.uint64(start) & np.uint64((1 << width) - 1)
        syndromes = _syndromes(values, width)
        flips = _flips(width, 1 + max_bits // len(PARTS))
        for s in range(16):
            own = np.flatnonzero(syndromes == s)
            home = np.uint64(1 << (s - 1) if s else 0)
            for flip in flips[s]:
                rows.append(own)
                cells.append(values[own] ^ flip | np.uint64(part << 22))
                homes.append(np.full(len(own), flip == home))
    return np.concatenate(rows), np.concatenate(cells).astype(np.int64), np.concatenate(homes)


def _links(cells: np.ndarray, nodes: np.ndarray, prints: np.ndarray, homes: np.ndarray, max_bits: int
           ) -> np.ndarray:
    """Edges that connect what lies within ``max_bits``, from rows sorted by cell.

    Each home and its partners are tied to the smallest node among them.  That
    connects the same nodes as all pairs would, and the ties of a dense group
    coincide, so a group of copies yields about one edge per member.
    """
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    ends = np.append(starts[1:], len(cells))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    own = np.flatnonzero(homes)
    first, count = starts[group[own]], (ends - starts)[group[own]]
    edges = [np.zeros((0, 2), np.int64)]
    for h0, h1 in _spans(count):
        n = count[h0:h1]
        begins = np.cumsum(n) - n
        guest = np.arange(n.sum()) + np.repeat(first[h0:h1] - begins, n)
        near = np.bitwise_count(np.repeat(prints[own[h0:h1]], n) ^ prints[guest]) <= max_bits
        low = np.minimum.reduceat(np.where(near, nodes[guest], np.iinfo(np.int64).max), begins)
        center = np.repeat(low, n)[near]
        other = nodes[guest[near]]
        tied = other != center
        edges.append(np.unique(np.stack([other[tied], center[tied]], 1), axis=0))
    return np.unique(np.concatenate(edges), axis=0)


def _spans(count: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows whose counts add up to about ``PAIRS_AT_ONCE``."""
    block = np.cumsum(count) // PAIRS_AT_ONCE
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(count)]])
    return ((int(a), int(b)) for a, b in zip(cuts, cuts[1:]) if b > a)


def _compare(max_bits: int, enough: int):
    """Streams rows sorted by anchor and part; holds one part, or many small ones."""
    def edges_of(table: pa.Table) -> pa.RecordBatch:
        cell, part, node, prints, home = (table.column(c).to_numpy() for c in ("cell", "part", "node", "print", "home"))
        group = np.cumsum(np.append(False, (cell[1:] != cell[:-1]) | (part[1:] != part[:-1])))
        edges = _links(group, node, prints.view(np.uint64), home, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                table = pa.Table.from_batches(held)
                cell, part = table.column("cell").to_numpy(), table.column("part").to_numpy()
                complete = int(np.count_nonzero((cell != cell[-1]) | (part != part[-1])))
                if complete:
                    yield edges_of(table.slice(0, complete))
                held, size = table.slice(complete).to_batches(), size - complete
        if held:
            yield edges_of(pa.Table.from_batches(held))

    return run


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                           shingle: int = 4, max_bits: int = 4, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the smallest document id reachable through
    links.  Null and empty texts have fingerprint zero and are linked like any
    other.  Repeated rows are each returned, with the same class.  A row without
    an id links nothing and has no class.  ``doc_id`` must hold integers.
    """
    run = work_dir(spark, "simhash")
    document_fingerprints(docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")),
                          "text", shingle).drop("text").write.parquet(f"{run}/prints")
    prints = spark.read.parquet(f"{run}/prints")
    (prints.where("doc IS NOT NULL").groupBy("fingerprint").agg(F.min("doc").alias("node"))
     .write.parquet(f"{run}/distinct"))
    distinct = spark.read.parquet(f"{run}/distinct")

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            rows, cells, homes = anchors(values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                cells, batch.column("node").to_numpy()[rows], values[rows], homes)], names=["cell", "node", "print", "home"])

    copied = distinct.mapInArrow(copies, "cell long, node long, print long, home boolean")
    copied.groupBy("cell").count().where(F.col("count") > anchor_rows).select(
        "cell", F.ceil(F.col("count") / anchor_rows).alias("parts")).write.parquet(f"{run}/crowded")
    dealt = (copied.join(spark.read.parquet(f"{run}/crowded"), "cell", "left")
             .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
             .select("cell", "node", "print", F.inline(F.expr(DEAL))))
    edges = (dealt.repartition("cell", "part").sortWithinPartitions("cell", "part")
             .mapInArrow(_compare(max_bits, anchor_rows), "u long, v long"))
    labels = edge_components(spark, edges)
    classes = (distinct.join(labels, distinct["node"] == labels["node"], "left")
               .select("fingerprint", F.coalesce("label", distinct["node"]).alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select(F.col("doc").alias(doc_id), "fingerprint",
                    F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate class of every document."""
    classes = near_duplicate_classes(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
