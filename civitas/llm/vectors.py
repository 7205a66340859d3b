"""Near-duplicate vectors through spherical k-means cells.

Unit vectors are assigned to cells around the means of a k-means clustering by
cosine, fitted on a bounded sample.  Each vector has a *home*, its nearest
cell, and is copied as a *guest* to every other cell that can be the home of a
vector linked to it.  The home vectors of a cell are compared with each other
and with its guests.

The search is exact.  A vector x with home c has x.c >= x.c' for every centre c',
so it lies on c's side of the plane between c and c'.  A vector y at angle t
from x is then at most sin(t) beyond that plane: y.c' - y.c <= sin(t) |c' - c|.
Cells for which y breaks this for some c' hold no partner of y.

How much that saves depends on the data.  Well separated groups meet few cells.
Vectors spread evenly over many dimensions are near every border, and then
nearly all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.graph import edge_components
from civitas.session import work_dir

SAMPLE = 20_000
#: Few large cells: where borders exclude little, each cell costs a copy of most vectors.
CELL_VECTORS = 5_000
MAX_CELLS = 64
#: A cell with more homes or guests than this is compared in several tasks.
CELL_ROWS = 20_000
#: Covers rounding in cosines of double precision.
ROUNDING = 1e-9
BLOCK = 128


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; safe for huge and tiny values."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres that maximise the summed cosine of each row to its nearest."""
    rng = np.random.default_rng(seed)
    centres = units[rng.permutation(len(units))[:cells]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(units[i:i + 4096] @ centres.T).argmax(1) for i in range(0, len(units), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def reachable_cells(units: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's home, and a mask of the cells that can be home to a vector linked to it."""
    cosines = units @ centres.T
    beyond = np.sqrt(1 - np.clip(min_cosine - ROUNDING, 0, 1) ** 2)
    reach = np.empty(cosines.shape, bool)
    for cell, centre in enumerate(centres):
        border = beyond * np.linalg.norm(centres - centre, axis=1) + ROUNDING
        reach[:, cell] = (cosines - cosines[:, cell:cell + 1] <= border).all(1)
    return cosines.argmax(1), reach


def _links(units: np.ndarray, nodes: np.ndarray, copies: np.ndarray, home: np.ndarray, guest: np.ndarray,
           local: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare the ``home`` rows of one cell, or part of a cell, with the ``guest`` rows.

    Returns nodes, the vectors linked to each (copies counted), and edges that
    connect what is linked: each home's partners are tied to the smallest node
    among them, so a dense group yields few different edges.  ``local`` rows live
    in the cell and meet each other from both sides; the others are only met
    here, so their links are counted as well.
    """
    homes, own, weights = units[home], nodes[home], copies[home]
    units, nodes, copies, local = units[guest], nodes[guest], copies[guest], local[guest]
    # Single precision decides all but the cosines next to the limit.
    single, doubt = units.astype(np.float32), (units.shape[1] + 8) * float(np.finfo(np.float32).eps)
    counts, met, edges = np.zeros(len(own), np.int64), np.zeros(len(nodes), np.int64), [np.zeros((0, 2), np.int64)]
    for start in range(0, len(own), BLOCK):
        here = slice(start, start + BLOCK)
        cosines = homes[here].astype(np.float32) @ single.T
        near = cosines >= min_cosine - doubt
        columns = np.flatnonzero(near.any(0))
        if not len(columns):
            continue
        near, unsure, block, others = near[:, columns], cosines[:, columns] < min_cosine + doubt, own[here], nodes[columns]
        unsure &= near
        for i in np.flatnonzero(unsure.any(1)):
            near[i, unsure[i]] = units[columns[unsure[i]]] @ homes[start + i] >= min_cosine
        near[block[:, None] == others] = False
        counts[here] = near @ copies[columns]
        met[columns] += weights[here] @ near
        low = np.minimum(np.where(near, others, np.iinfo(np.int64).max).min(1), block)
        for center in np.unique(low[near.any(1)]):
            mine = low == center
            tied = np.union1d(others[near[mine].any(0)], block[mine])
            tied = tied[tied != center]
            edges.append(np.stack([tied, np.full(len(tied), center)], 1))
    edge = np.unique(np.concatenate(edges), axis=0)
    linked, counts = np.concatenate([own, nodes[~local]]), np.concatenate([counts, met[~local]])
    return linked[counts > 0], counts[counts > 0], edge[:, 0], edge[:, 1]


def _compare(min_cosine: float, kind: type):
    """Streams rows sorted by cell and part, and compares one part at a time."""
    def result(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        nodes, copies, home, guest, local = (table.column(c).to_numpy() for c in ("node", "copies", "home", "guest", "local"))
        units = unit_rows(np.frombuffer(b"".join(table.column("packed").to_pylist()), kind).reshape(len(nodes), -1))
        linked, count, u, v = _links(units, nodes, copies, home, guest, local, min_cosine)
        nothing = [None] * len(u), [None] * len(linked)
        return pa.RecordBatch.from_arrays([
            pa.array(linked.tolist() + nothing[0], pa.int64()), pa.array(count.tolist() + nothing[0], pa.int64()),
            pa.array(nothing[1] + u.tolist(), pa.int64()), pa.array(nothing[1] + v.tolist(), pa.int64())],
            names=["node", "links", "u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            cell, part = batch.column("cell").to_numpy(), batch.column("part").to_numpy()
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
                if b > a:
                    if held and (cell[a], part[a]) != now:
                        yield result(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    now = (cell[a], part[a])
        if held:
            yield result(held)

    return run


def _find_links(spark: SparkSession, distinct: DataFrame, width: int, count: int, folder: str, min_cosine: float,
                sample: int, cell_vectors: int, cell_rows: int) -> None:
    """Compare the ``count`` different vectors of one length and write what was found to ``folder/found``."""
    fitted = distinct.where(F.size("value") == width)
    drawn = fitted.select("value").orderBy(F.xxhash64("node")).limit(sample).collect()
    cells = int(min(MAX_CELLS, len(drawn), count // cell_vectors + 1))
    shared = spark.sparkContext.broadcast(spherical_kmeans(unit_rows(np.array([r.value for r in drawn])), cells))

    kind = np.float32 if distinct.schema["value"].dataType.elementType == T.FloatType() else np.float64

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        number = np.arange(len(centres))
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                rows = batch.slice(start, 2048)
                values = rows.column("value").flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
                home, reach = reachable_cells(unit_rows(values), centres, min_cosine)
                # Of two cells only one receives the other's vectors; which one alternates.
                reach &= ((home[:, None] + number) % 2 == 0) == (number < home[:, None])
                reach[np.arange(len(home)), home] = False
                ends = np.concatenate([[0], np.cumsum(reach.sum(1))])
                yield pa.RecordBatch.from_arrays([
                    rows.column("node"), rows.column("copies"), pa.array([v.tobytes() for v in values], pa.binary()),
                    pa.array(home, pa.int32()), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.nonzero(reach)[1], pa.int32()))],
                    names=["node", "copies", "packed", "home", "visits"])

    fitted.mapInArrow(assign, "node long, copies long, packed binary, home int, visits array<int>").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    stays = F.inline(F.concat(F.array(F.struct(F.col("home").alias("cell"), F.lit(True).alias("local"))),
                              F.transform("visits", lambda c: F.struct(c.alias("cell"), F.lit(False).alias("local")))))
    # A crowded cell has a grid of parts: homes choose the row and guests the
    # column, so every home meets every guest in one part.
    grid = placed.select(stays).groupBy("cell").agg(
        F.ceil(F.count_if("local") / cell_rows).alias("rows"), F.ceil(F.count("*") / cell_rows).alias("columns"))
    row, column = (F.pmod(F.xxhash64("node"), F.col(c)) for c in ("rows", "columns"))
    part = lambda i, k, home, guest: F.struct((i * F.col("columns") + k).alias("part"), home.alias("home"), guest.alias("guest"))
    as_guest = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
                           lambda i: part(i, column, F.col("local") & (i == row), F.lit(True)))
    as_home = F.when(F.col("local"), F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda k: k != column),
        lambda k: part(row, k, F.lit(True), F.lit(False)))).otherwise(F.array())
    dealt = (placed.select("node", "copies", "packed", stays).join(F.broadcast(grid.where("rows > 0")), "cell")
             .select("cell", "node", "copies", "packed", "local", F.inline(F.concat(as_guest, as_home))))
    # A fixed number of partitions: the work is in the comparisons, not in the bytes.
    (dealt.repartition(4 * spark.sparkContext.defaultParallelism, "cell", "part").sortWithinPartitions("cell", "part")
     .mapInArrow(_compare(min_cosine, kind), "node long, links long, u long, v long").write.parquet(f"{folder}/found"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, *, vec_id: str = "vec_id",
                           embedding: str = "embedding", min_cosine: float = 0.9, sample: int = SAMPLE,
                           cell_vectors: int = CELL_VECTORS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links, class and representative of every vector.

    Vectors are linked at a cosine of ``min_cosine`` or more.  Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable through links) and ``kept`` (true for that one).

    A vector that is null, empty, zero, or holds null or non-finite values links
    with nothing.  Vectors of different lengths are not compared with each other.  Rows
    with the same vector are compared once and all counted.  A row without an id is
    returned without a class and counts as nobody's partner.
    """
    run = work_dir(spark, "near_vectors")
    value = F.col(embedding)
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
                                          ) & F.exists(value, lambda x: x != 0)
    ids = vectors.select(F.col(vec_id).cast("long").alias("id"), F.when(sound, value).alias("value"))
    (ids.where("id IS NOT NULL AND value IS NOT NULL").groupBy("value")
     .agg(F.min("id").alias("node"), F.count("*").alias("copies")).write.parquet(f"{run}/distinct"))
    distinct = spark.read.parquet(f"{run}/distinct")
    widths = distinct.groupBy(F.size("value").alias("width")).count().collect()  # vectors of other lengths don't meet
    if not widths:
        return ids.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    for width, count in widths:
        _find_links(spark, distinct, width, count, f"{run}/{width}", min_cosine, sample, cell_vectors, cell_rows)
    found = spark.read.parquet(*[f"{run}/{width}/found" for width, _ in widths])
    labels = edge_components(spark, found.where("u IS NOT NULL").select("u", "v")).select(
        F.col("node").alias("member"), "label")
    links = found.where("node IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "node", "left").join(labels, F.col("node") == F.col("member"), "left")
               .select("value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("label", "node").alias("component_id")))
    known = F.col("id").isNotNull()
    return (ids.join(classes, "value", "left")
            .select(F.col("id").alias(vec_id), F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(known, F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(False))))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
