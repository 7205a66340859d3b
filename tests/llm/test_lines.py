import random

import numpy as np
import pytest

from civitas.llm.lines import drop_repeated_lines, see, _holds

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(docs):
    first, holders = {}, {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders.setdefault(_key(line), set()).add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(_key(x)) < 10 or min(holders[_key(x)]) == doc]
        out.append((doc, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("filter_bytes", [1 << 12, 1 << 26])
def test_equals_brute_force(spark, filter_bytes):
    rng = random.Random(1)
    pool = ["short", "123456789", "ééééééééé", "éééééééééé", "A shared line of text", "  a SHARED line of text\t",
            "\xa0a shared line of text", "Élan shared line", "élan shared line", "twice here only"]
    docs = []
    for i in range(300):
        lines = [rng.choice(pool) if rng.random() < .4 else f"line number {i} {j} alone" for j in range(rng.randint(0, 8))]
        docs.append((i, "\n".join(lines) + rng.choice(["", "\n", "\r\n"])))
    docs += [(900, None), (901, ""), (902, "twice in one document\ntwice in one document"), (5, docs[5][1]),
             (None, "a shared line of text\nheld by no document"), (903, "x" * 300_000 + "\nA shared line of text")]
    df = spark.createDataFrame([(d, t, 7, "x") for d, t in docs], "doc_id long, text string, n_lines int, line string")
    got = drop_repeated_lines(spark, df.repartition(5), max_filter_bytes=filter_bytes)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=repr) == _expected(docs)


def test_empty_table(spark):
    assert drop_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_second_filter_misses_no_repeat():
    once, twice = np.zeros((2, 1 << 10), np.uint8)
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 500).astype(np.uint64)
    see(once, twice, hashes[:300])
    see(once, twice, hashes[200:])
    assert _holds(twice, hashes[200:300]).all() and _holds(twice, hashes).mean() < 0.6
