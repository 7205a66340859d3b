from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civitas.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest

SCHEMA = "doc_id long, lang string, text string, root int, place string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The top of some nodes and the siblings of each, level by level."""
    beside, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            beside[i] += [nodes[at ^ 1]] if at ^ 1 < len(nodes) else []
        above = [at // 2 for at in above]
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def _expected(rows):
    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        groups[lang].append((doc_id is not None, doc_id, _hash(written(doc_id) + written(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, tops = _tree([top for top, _ in trees])
    return sorted((str(row[1]), row[2], top, root, _hash("".join(beside + tops[g])))
                  for g, (top, besides) in enumerate(trees)
                  for row, beside in zip(sorted(groups[names[g]]), besides))


def _rows(counts):
    rows = [(i, lang, f"é{i}" * (i % 4), i, "x") for lang, n in counts.items() for i in range(n)]
    return rows + [(3, "en", None, 1, "x"), (3, "en", "b", 1, "x"), (3, "en", "b", 1, "x"), (3, "en", "b" * 100_000, 1, None)]


@pytest.mark.parametrize("counts", [{"en": 0}, {"en": 61, None: 9, "": 1, "é": 2, "z": 33}, {str(i): 2 for i in range(20)}])
@pytest.mark.parametrize("levels", [2, 12])
def test_equals_tree_built_in_memory(spark, levels, counts):
    rows = _rows(counts)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest("doc_id", "text")).drop("text").repartition(3)
    found = build_manifest(spark, docs, block_levels=levels)
    assert found.columns == ["doc_id", "lang", "place", "leaf", "subroot", "root", "proof"]
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                       fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == _expected(rows)
    assert all(r[5] == r.root for r in got)


def test_changed_row_breaks_its_proof(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), row_digest("id").alias("leaf"),
                                   row_digest(F.col("id") + F.when(F.col("id") == 7, 1).otherwise(0)).alias("now"))
    found = build_manifest(spark, docs)
    assert [r.doc_id for r in found.where(fold_proof(F.col("now"), F.col("proof")) != F.col("root")).collect()] == [7]


def test_empty_table(spark):
    assert build_manifest(spark, spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0
