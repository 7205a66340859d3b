import random
import re

import numpy as np
import pytest
import xxhash

from civitas.llm.simhash import anchors, near_duplicate_classes


def _fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(docs):
    prints = {d: _fingerprint(t) for d, t in docs if d is not None}
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return prints, label


@pytest.mark.parametrize("anchor_rows", [3, 500_000])
def test_classes_equal_brute_force(spark, anchor_rows):
    rng = random.Random(2)
    docs = []
    for g in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 40, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            docs.append((len(docs) * 3 % 500, rng.choice([" ", "\t\n", " \x0b"]).join(copy)))
    docs += [(901, None), (902, ""), (903, " \n"), (904, "Élan VITAL"), (905, "Élan vital"), (906, "élan vital"),
             (None, "Élan vital"), docs[0], (907, "long text " * 40_000)]
    prints, label = _classes(docs)
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, node int").repartition(4)
    rows = near_duplicate_classes(spark, df, anchor_rows=anchor_rows).collect()
    assert len(rows) == len(docs)
    for r in rows:
        if r.doc_id is not None:
            assert r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == label[r.doc_id]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert len(set(label.values())) < len(label)


def test_partners_meet_at_a_home():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    rows, cells, homes = anchors(np.concatenate([a, b]), 4)
    seen = set(zip(rows.tolist(), cells.tolist()))
    home = {}
    for r, c, h in zip(rows.tolist(), cells.tolist(), homes):
        if h:
            home.setdefault(r, []).append(c)
    assert all(len(x) == 3 for x in home.values())
    assert all(any((i + 400, c) in seen for c in home[i]) for i in range(400))


def test_empty_table(spark):
    assert near_duplicate_classes(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
