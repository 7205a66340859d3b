import pytest

from civitas.operators.graph import connected_components
from civitas.plans import memberships
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (memberships.validity_history, memberships.VALIDITY_HISTORY_SQL),
    (memberships.current_party, memberships.CURRENT_PARTY_SQL),
    (memberships.load_party_memberships, memberships.LOAD_PARTY_MEMBERSHIPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) > 0


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    # A chain a-b-c-d through keys, a separate pair, a node linked to itself, an isolated node.
    links = [("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"),
             ("x", "k9"), ("y", "k9"), ("s", "k5"), ("s", "k5")]
    nodes = sorted({n for n, _ in links} | {"z"})
    got = {r.node: r.label for r in connected_components(
        spark, spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, key string")).collect()}
    assert got == _union_find(nodes, links)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_person_resolution_matches_union_find(spark, request, folder):
    sf = request.getfixturevalue(folder)
    import hashlib
    import re

    import duckdb
    con = duckdb.connect()
    cand = con.execute(f"SELECT titulo_eleitor, cpf FROM read_parquet('{sf}/candidaturas.parquet')").fetchall()
    fil = con.execute(f"SELECT titulo_eleitor FROM read_parquet('{sf}/filiacoes.parquet')").fetchall()

    def h(cpf):
        if cpf is None:
            return None
        d = re.sub(r"[^0-9]", "", cpf)
        return hashlib.sha256(d.zfill(11).encode()).hexdigest() if 1 <= len(d) <= 11 else None

    nodes, links = set(), []
    for t, cpf in cand:
        t = t.strip(" ") if t is not None else None
        if t:
            nodes.add(t)
            if h(cpf):
                links.append((t, h(cpf)))
    for (t,) in fil:
        t = t.strip(" ") if t is not None else None
        if t:
            nodes.add(t)
    want = _union_find(sorted(nodes), links)
    got = {r.titulo_eleitor: (r.pessoa, r.componente_tamanho)
           for r in memberships.person_entity_resolution(spark, sf).collect()}
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {n: (p, sizes[p]) for n, p in want.items()}


def test_long_chain_converges_in_few_rounds(spark):
    # A chain of 300 nodes: n000 - k000 - n001 - k001 - ... in shuffled id order.
    import random
    names = [f"n{i:03d}" for i in range(300)]
    random.Random(5).shuffle(names)
    links = []
    for i in range(299):
        links += [(names[i], f"k{i}"), (names[i + 1], f"k{i}")]
    rounds = []
    got = {r.node: r.label for r in connected_components(
        spark, spark.createDataFrame([(n,) for n in names], "node string"),
        spark.createDataFrame(links, "node string, key string"), rounds_used=rounds).collect()}
    assert set(got.values()) == {min(names)}
    assert rounds[0] <= 20
