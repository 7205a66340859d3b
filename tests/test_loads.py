import pytest
from pyspark.sql import functions as F

from civitas.plans import loads, marts
from civitas.warehouse.audit import read_audit
from civitas.warehouse.snapshots import published_paths, read_published
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (loads.load_parties, loads.LOAD_PARTIES_SQL),
    (loads.load_votes, loads.LOAD_VOTES_SQL),
    (loads.load_amendments, loads.LOAD_AMENDMENTS_SQL),
    (loads.load_public_works, loads.LOAD_PUBLIC_WORKS_SQL),
    (loads.load_demography, loads.LOAD_DEMOGRAPHY_SQL),
    (loads.load_finances, loads.LOAD_FINANCES_SQL),
    (loads.load_municipal_management, loads.LOAD_MUNICIPAL_MANAGEMENT_SQL),
    (loads.load_employment, loads.LOAD_EMPLOYMENT_SQL),
    (loads.load_monitoring, loads.LOAD_MONITORING_SQL),
    (loads.incremental_files, loads.INCREMENTAL_FILES_SQL),
    (loads.nest_children, loads.NEST_CHILDREN_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) >= 0


def test_municipality_load_stamps_and_rejects(spark, odd, scratch):
    root = f"{scratch}/wh"
    r1 = loads.run_load_municipalities(spark, odd, root, run_ts="2025-01-01 00:00:00")
    first = read_published(spark, root, "dim_municipio")
    assert r1.inserted == first.count() and r1.updated == 0
    assert first.where("created_at <> updated_at").count() == 0
    rejected = read_published(spark, root, "dim_municipio_rejeitados")
    assert r1.rejected == rejected.count()
    assert r1.raw == r1.inserted + r1.rejected
    r2 = loads.run_load_municipalities(spark, odd, root, run_ts="2025-02-01 00:00:00")
    second = read_published(spark, root, "dim_municipio")
    assert r2.inserted == 0 and r2.updated == r1.inserted
    assert second.count() == first.count()
    assert second.where("created_at = timestamp_ntz'2025-01-01 00:00:00' and "
                        "updated_at = timestamp_ntz'2025-02-01 00:00:00'").count() == second.count()
    cols = [c for c in second.columns if c not in ("created_at", "updated_at", "geom", "centroide")]
    assert second.select(*cols).exceptAll(first.select(*cols)).count() == 0
    audit = read_audit(spark, root).where("tabela_destino = 'dim_municipio'").collect()
    assert len(audit) == 2 and {a.status for a in audit} <= {"Sucesso", "Parcial"}


def test_loading_twice_adds_nothing(spark, sf, scratch):
    root = f"{scratch}/wh"
    a = loads.run_load_votes(spark, sf, root)
    b = loads.run_load_votes(spark, sf, root)
    assert a.inserted > 0 and b.inserted == 0 and b.updated == a.inserted
    assert read_published(spark, root, "fato_votacao").count() == a.inserted
    e1 = loads.run_load_amendments(spark, sf, root)
    e2 = loads.run_load_amendments(spark, sf, root)
    fact = read_published(spark, root, "fato_emenda")
    assert fact.count() == e1.inserted == e2.inserted
    assert fact.exceptAll(loads.load_amendments(spark, sf).select(*fact.columns)).count() == 0


def test_finance_load_fails_or_quarantines(spark, sf, scratch):
    from civitas.operators.quality import QualityError
    root = f"{scratch}/wh"
    with pytest.raises(QualityError):
        loads.run_load_finances(spark, sf, root, quarantine=False)
    assert "fato_financas" not in published_paths(spark, root)
    r = loads.run_load_finances(spark, sf, root)
    assert r.status == "Parcial" and r.rejected > 0
    statuses = [a.status for a in read_audit(spark, root).orderBy("id").collect()]
    assert statuses == ["Falha", "Parcial"]


def test_parties_insert_if_absent(spark, sf, scratch):
    root = f"{scratch}/wh"
    a = loads.run_load_parties(spark, sf, root)
    b = loads.run_load_parties(spark, sf, root)
    assert a.inserted == loads.load_parties(spark, sf).count() and b.inserted == 0


def test_surrogate_ids_are_stable_and_grow(spark, sf):
    ids = loads.surrogate_keys(spark, sf)
    rows = {r.sq_candidato: r.id for r in ids.collect()}
    assert len(rows) == len(set(rows.values())) and min(rows.values()) > 0
    again = {r.sq_candidato: r.id for r in loads.surrogate_keys(spark, sf).collect()}
    assert again == rows
    # Previous assignment of half the keys; the rest are new and must get larger ids.
    keys = sorted(rows)
    prev = spark.createDataFrame([(k, rows[k] + 1000) for k in keys[::2]], "sq_candidato bigint, id bigint")
    grown = {r.sq_candidato: r.id for r in loads.surrogate_keys(spark, sf, prev).collect()}
    old_max = max(rows[k] + 1000 for k in keys[::2])
    assert all(grown[k] == rows[k] + 1000 for k in keys[::2])
    assert all(grown[k] > old_max for k in keys[1::2])
    assert len(set(grown.values())) == len(grown) == len(rows)


def test_refresh_marts_publishes_both(spark, sf, scratch):
    root = f"{scratch}/marts"
    out = {r.mart: r.linhas for r in marts.refresh_marts(spark, sf, root).collect()}
    con = duckdb_connection(sf)
    want = dict(con.execute(marts.REFRESH_MARTS_SQL).fetchall())
    assert out == want
    paths = published_paths(spark, root)
    assert set(paths) == {"municipality_profile", "amendments_by_municipality"}
    marts.refresh_marts(spark, sf, root)
    assert published_paths(spark, root) != paths


def test_upsert_job_counts_and_stamps(spark, sf, scratch):
    from civitas.plans.amendments import run_upsert_amendments, upsert
    root = f"{scratch}/wh"
    first, second = run_upsert_amendments(spark, sf, root, run_ts="2025-03-01 00:00:00")
    acts = {r.acao: r["count"] for r in upsert(spark, sf).groupBy("acao").count().collect()}
    assert second.inserted == acts.get("insert", 0) and second.updated == acts.get("update", 0)
    state = read_published(spark, root, "emendas_estado")
    assert state.count() == sum(acts.values())
    assert state.where("created_at > updated_at").count() == 0


def test_enforced_finance_load_fails_by_default(spark, sf, scratch):
    from civitas.operators.quality import QualityError
    from civitas.plans.quality import run_enforced_finance_load
    with pytest.raises(QualityError):
        run_enforced_finance_load(spark, sf, f"{scratch}/wh")
    assert run_enforced_finance_load(spark, sf, f"{scratch}/wh", quarantine=True).status == "Parcial"


def test_candidacy_load_hashes_and_feeds_people(spark, sf, scratch):
    from civitas.plans.memberships import run_load_party_memberships
    from civitas.plans.people import run_load_candidacies
    root = f"{scratch}/wh"
    fact, people = run_load_candidacies(spark, sf, root, run_ts="2025-01-01 00:00:00")
    written = read_published(spark, root, "fato_candidatura")
    assert "cpf" not in written.columns and written.count() == fact.inserted
    dim = read_published(spark, root, "dim_parlamentar")
    assert dim.count() == dim.select("cpf_hash").distinct().count() == people.inserted
    again = run_load_candidacies(spark, sf, root, run_ts="2025-02-01 00:00:00")
    assert again[1].inserted == 0 and again[1].updated == people.inserted
    assert read_published(spark, root, "dim_parlamentar").where(
        "created_at = timestamp_ntz'2025-01-01 00:00:00'").count() == people.inserted
    m = run_load_party_memberships(spark, sf, root)
    assert m.inserted == read_published(spark, root, "hist_filiacao_partidaria").count() > 0


def test_reload_replaces_a_year_whose_lines_are_all_refused(spark, odd, scratch):
    from civitas.sources.raw import Tables

    t, root = Tables(spark, odd), f"{scratch}/wh"
    loads.run_load_amendments(spark, odd, root)
    year = read_published(spark, root, "fato_emenda").groupBy("ano_loa").count().orderBy("ano_loa").first().ano_loa
    refused = t.emendas.where(F.col("ano_loa") == year).withColumn("codigo_ibge", F.lit("9999999"))
    refused.write.parquet(f"{scratch}/next/emendas.parquet")
    t.municipios.write.parquet(f"{scratch}/next/municipios.parquet")
    first = read_published(spark, root, "fato_emenda_rejeitados").count()
    result = loads.run_load_amendments(spark, f"{scratch}/next", root)
    assert result.inserted == 0 and result.rejected > 0
    assert read_published(spark, root, "fato_emenda").where(F.col("ano_loa") == year).count() == 0
    assert read_published(spark, root, "fato_emenda_rejeitados").count() == first + result.rejected


@pytest.mark.parametrize("job,table,source", [
    (loads.run_load_public_works, "fato_obra_pac", "obras"), (loads.run_load_demography, "fato_demografia", "demografia"),
    (loads.run_load_municipal_management, None, "gestao"), (loads.run_load_employment, None, "emprego")])
def test_second_load_updates_and_audits(spark, odd, scratch, job, table, source):
    root = f"{scratch}/wh"
    one, two = job(spark, odd, root), job(spark, odd, root)
    assert (two.inserted, two.updated) == (0, one.inserted) and one.inserted > 0
    assert one.raw == spark.read.parquet(f"{odd}/{source}.parquet").count()
    assert read_published(spark, root, table or one.table).count() == one.inserted
    rows = read_audit(spark, root).collect()
    assert len(rows) == 2 and all(r.status == ("Parcial" if one.rejected else "Sucesso") for r in rows)


def test_untouched_partitions_keep_their_files(spark, odd, scratch):
    from civitas.sources.raw import Tables
    from civitas.warehouse.snapshots import published_parts

    t, root = Tables(spark, odd), f"{scratch}/wh"
    loads.run_load_amendments(spark, odd, root)
    before, fact = published_parts(spark, root, "fato_emenda"), read_published(spark, root, "fato_emenda")
    year = min(before)
    t.emendas.where(F.col("ano_loa") == int(year)).write.parquet(f"{scratch}/next/emendas.parquet")
    t.municipios.write.parquet(f"{scratch}/next/municipios.parquet")
    loads.run_load_amendments(spark, f"{scratch}/next", root)
    after = published_parts(spark, root, "fato_emenda")
    assert before.keys() == after.keys() and len(before) > 1
    assert {y for y in before if before[y] != after[y]} == {year}
    again = read_published(spark, root, "fato_emenda")
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0
