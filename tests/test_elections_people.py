import pytest

from civitas.plans import elections, people
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (elections.vote_totals, elections.VOTE_TOTALS_SQL),
    (elections.vote_share, elections.VOTE_SHARE_SQL),
    (elections.election_winners, elections.ELECTION_WINNERS_SQL),
    (elections.star_enrich, elections.STAR_ENRICH_SQL),
    (elections.current_mayor, elections.CURRENT_MAYOR_SQL),
    (elections.campaign_cost_per_vote, elections.CAMPAIGN_COST_PER_VOTE_SQL),
    (people.hash_person_ids, people.HASH_PERSON_ID_SQL),
    (people.load_candidacies, people.LOAD_CANDIDACIES_SQL),
    (people.dedupe_people, people.DEDUPE_PEOPLE_SQL),
    (people.insert_if_absent, people.INSERT_IF_ABSENT_SQL),
    (people.party_switching, people.PARTY_SWITCHING_SQL),
    (people.candidate_wealth_growth, people.CANDIDATE_WEALTH_GROWTH_SQL),
    (people.validity_join, people.VALIDITY_JOIN_SQL),
    (people.author_fallback, people.AUTHOR_FALLBACK_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) >= 0


def test_vote_total_row_wins_over_zones(spark):
    rows = [(1, 2020, 1, 11, "3500001", 1, 10, "2021-01-01"),
            (1, 2020, 1, 11, "3500001", 2, 20, "2021-01-01"),
            (1, 2020, 1, 11, "3500001", None, 35, "2021-01-01"),
            (2, 2020, 1, 11, "3500001", 1, 10, "2021-01-01"),
            (2, 2020, 1, 11, "3500001", 2, 20, "2021-01-01"),
            (2, 2020, 1, 11, "3500001", 2, 25, "2021-02-01")]
    df = spark.createDataFrame(rows, "sq_candidato bigint, ano_eleicao smallint, turno smallint, "
                                     "codigo_cargo smallint, codigo_ibge string, "
                                     "zona_eleitoral smallint, votos int, d string")
    df = df.selectExpr("*", "cast(d as timestamp_ntz) data_carga")
    out = {r.sq_candidato: r.votos for r in elections.totals_from_votes(df).collect()}
    assert out == {1: 35, 2: 35}
    shares = elections.shares_from_totals(elections.totals_from_votes(df)).collect()
    assert abs(sum(r.participacao for r in shares) - 1.0) < 1e-12


def test_hash_ignores_punctuation_and_leading_zeros(spark):
    from civitas.functions.ids import hash_person_id
    from pyspark.sql import functions as F
    # Made-up tax numbers for the test.
    df = spark.createDataFrame([("012.345.678-90",), ("01234567890",), ("1234567890",),
                                (" 1234567890 ",), ("abc",), ("123456789012",)], "cpf string")
    hashes = [r.h for r in df.select(hash_person_id(F.col("cpf")).alias("h")).collect()]
    assert len(set(hashes[:4])) == 1 and hashes[4] is None and hashes[5] is None
    import hashlib
    assert hashes[0] == hashlib.sha256(b"01234567890").hexdigest()


def test_validity_is_half_open(spark, scratch):
    import datetime as dt

    from civitas.sources.raw import RAW_SCHEMAS
    # Invented party versions and one candidacy for the test.
    parties = [(1, "ABC", "Old", 10, None, "Ativo", dt.date(2020, 1, 1), dt.date(2022, 10, 1)),
               (2, " abc", "New", 10, None, "Ativo", dt.date(2022, 10, 1), None),
               (3, "XYZ", "Other", 11, None, "Ativo", dt.date(1900, 1, 1), None)]
    spark.createDataFrame(parties, RAW_SCHEMAS["partidos"]).write.parquet(f"{scratch}/partidos.parquet")
    cols = spark.createDataFrame([], RAW_SCHEMAS["candidaturas"]).columns
    rows = []
    for sq, year, party in [(1, 2022, "abc "), (2, 2020, "ABC"), (3, 2018, "ABC"), (4, 2022, "NONE")]:
        r = dict(sq_candidato=sq, ano_eleicao=year, sigla_partido=party, fonte="E01",
                 data_carga=dt.datetime(2023, 1, 1))
        rows.append(tuple(r.get(c) for c in cols))
    spark.createDataFrame(rows, RAW_SCHEMAS["candidaturas"]).write.parquet(
        f"{scratch}/candidaturas.parquet")
    out = {r.sq_candidato: r.id_partido for r in people.validity_join(spark, scratch).collect()}
    # Probe 2022-10-01: the first version ends that day (exclusive), the second starts it.
    assert out == {1: 2, 2: 1, 3: None, 4: None}


def test_shares_with_a_hot_municipality_under_skew_splitting(spark):
    import datetime as dt
    import random
    # Invented votes: municipality 3500001 holds a third of all rows.
    rnd = random.Random(9)
    rows = []
    for i in range(3000):
        muni = "3500001" if i % 3 == 0 else f"{3500002 + i % 40}"
        rows.append((i % 700, 2024, 1, 13, muni, i % 50, rnd.randint(0, 100),
                     dt.datetime(2024, 11, 1) + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, "sq_candidato bigint, ano_eleicao smallint, turno smallint, "
                                     "codigo_cargo smallint, codigo_ibge string, zona_eleitoral smallint, "
                                     "votos int, data_carga timestamp_ntz")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = {(r.sq_candidato, r.codigo_ibge): r.participacao
               for r in elections.shares_from_totals(elections.totals_from_votes(df)).collect()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Brute force in Python (latest row per zone key, then sums).
    latest = {}
    for sq, ano, turno, cargo, muni, zona, votos, ts in rows:
        latest[(sq, turno, muni, zona)] = votos
    totals, groups = {}, {}
    for (sq, turno, muni, zona), votos in latest.items():
        totals[(sq, muni)] = totals.get((sq, muni), 0) + votos
    for (sq, muni), v in totals.items():
        groups[muni] = groups.get(muni, 0) + v
    want = {k: (v / groups[k[1]] if groups[k[1]] else None) for k, v in totals.items()}
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-12 for k in want)
