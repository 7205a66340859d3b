import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import negatives
from civitas.llm.negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _expected(rows, is_anchor, positives=5, count=10):
    """All pairs, sorted and cut as the definition says."""
    usable = {}
    for i, label, v, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in usable.items()}
    out = set()
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items()
                        if i != a and len(w) == len(v))
        for near, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(s, i) for s, i, other in scored if other != label and 30 * -near <= 100 * -s <= 90 * -near]
            out |= {(a, p, k + 1, i, -near, -s) for k, (s, i) in enumerate(inside[:count])}
    return out


def _rows():
    """Made-up vectors with ties, zeros, copies, two lengths, and rows that take no part."""
    rng = random.Random(9)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.5, rng.random()]) for _ in range(3 if i % 9 else 2)], "x")
            for i in range(1, 160)]
    rows += [(i, rng.randrange(3), [0.5, 0.25, 0.5], "x") for i in range(160, 200)]
    rows += [(400, 1, [0.0, 0.0, 0.0], "x"), (410, None, [0.5, 0.5, 0.5], "x"), (420, 1, None, "x"),
             (430, 1, [0.5, None, 0.5], "x"), (440, 1, [0.5, math.nan, 0.5], "x"), (450, 1, [math.inf, 0.5, 0.5], "x"),
             (None, 1, [0.5, 0.5, 0.5], "x"), (460, 1, [], "x")]
    return rows + rows[:50] + [(10, 2, [0.9, 0.9, 0.9], "x"), (10, 0, [0.9, 0.9, 0.9], "x")]


@pytest.mark.parametrize("anchor_block, row_block, scores", [(8192, 16_384, 1 << 21), (4, 30, 50)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, anchor_block, row_block, scores):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(negatives, "ROW_BLOCK", row_block)
    monkeypatch.setattr(negatives, "SCORES", scores)
    found = mine_hard_negatives(spark, spark.createDataFrame(_rows(), SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    rows = [tuple(r) for r in found.collect()]
    want = _expected(_rows(), lambda i: i % 10 == 0)
    assert len(rows) == len(want) > 100 and set(rows) == want


def test_empty_tables_and_bad_windows(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    assert mine_hard_negatives(spark, rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark, rows, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark, rows, F.lit(True), most=120)


def test_inner_products_stay_exact():
    left, right = np.array([[2 ** 40, 3], [1, 2]]), np.array([[2 ** 20, 1], [2 ** 40, 0]])
    assert inner_products(left, right).tolist() == [[2 ** 60 + 3, 2 ** 63 - 1], [2 ** 20 + 2, 2 ** 40]]
