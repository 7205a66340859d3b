import numpy as np
import pytest

from civitas.llm.vectors import near_duplicate_vectors, reachable_cells, similar_embeddings, unit_rows


def _expected(rows, min_cosine=0.9):
    """Brute force over all pairs."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v
            and np.isfinite(np.array(v, float)).all() and any(v)]
    ids = np.array([i for i, _ in good])
    units = np.stack([v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for _, v in good])
    near = units @ units.T >= min_cosine
    label = ids.copy()
    while True:
        low = np.where(near, label, label.max()).min(1)
        if (low == label).all():
            break
        label = low
    out = {i: (0, i, True) for i, _ in rows if i is not None}
    return out | {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(1), label)}


@pytest.mark.parametrize("cell_rows", [7, 50_000])
def test_equals_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(40):
        base = rng.normal(size=16)
        for _ in range(rng.choice([1, 1, 2, 12])):
            rows.append((len(rows) * 7 % 1009, (base + rng.normal(size=16) * .12).astype(np.float32).tolist()))
    rows += [(2000 + i, rows[3][1]) for i in range(5)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [1.0] * 15 + [None]), (3004, [1.0] * 15 + [float("nan")]),
             (3005, [1.0] * 15 + [float("inf")]), (3006, [1e-30 * x for x in rows[5][1]]), (3007, [1e30 * x for x in rows[5][1]])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + [(None, rows[0][1])]], "vec_id long, embedding array<float>, node string")
    got = near_duplicate_vectors(spark, df.repartition(4), cell_vectors=30, cell_rows=cell_rows).collect()
    assert len(got) == len(rows) + 1
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == _expected(rows)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(spark, empty).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_duplicate_vectors(spark, nulls).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_all_links_over_many_cells(spark):
    """Pairs up to 25 degrees apart, most of them with a cell border between them."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(600, 8))
    near = base + rng.normal(size=base.shape) * .3
    rows = list(enumerate(np.concatenate([base, near]).astype(np.float32).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(spark, df, cell_vectors=30, cell_rows=100).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows)


def test_reach_excludes_far_cells():
    centres = np.eye(4)
    home, reach = reachable_cells(unit_rows(np.array([[1, .01, 0, 0], [1, .9, 0, 0]])), centres, 0.9)
    assert home.tolist() == [0, 0]
    assert reach.tolist() == [[True, False, False, False], [True, True, False, False]]


def test_equals_brute_force_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = similar_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows)


def test_vectors_of_two_lengths(spark):
    """Each length is searched for itself, also the rarer one."""
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [0.0, 0.0, 1.0]),
            (5, [1.0, 0.0]), (6, [1.0, 0.1]), (7, [0.0, 1.0])]
    found = near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7)}
