"""Tables in buckets, the amendment upkeep, and the log that is published with the data."""

import pytest
from pyspark.sql import functions as F

from civitas.plans import upkeep
from civitas.plans.amendments import run_upsert_amendments
from civitas.plans.current import AMENDMENT_LINE_KEY, current_amendment_lines
from civitas.plans.marts import summarize_amendments
from civitas.plans.upkeep import INCREMENTAL_MARTS_SQL, MEASURES, AmendmentUpkeep, incremental_marts
from civitas.sources.raw import Tables
from civitas.warehouse import loader, snapshots
from civitas.warehouse.audit import read_audit
from civitas.warehouse.loader import run_load
from civitas.warehouse.snapshots import published_parts, read_published
from tests.helpers import assert_same_rows, duckdb_connection


def _same(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_changed_summaries_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(incremental_marts(spark, tables), duckdb_connection(tables), INCREMENTAL_MARTS_SQL) > 10


def test_summary_equals_full_refresh_after_inserts_restatements_and_moves(spark, odd, scratch):
    t = Tables(spark, odd)
    day = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    known = [r[0] for r in t.municipios.select("codigo_ibge").orderBy("codigo_ibge").limit(2).collect()]
    few = current_amendment_lines(t.emendas).where("codigo_ibge IS NOT NULL").orderBy(*AMENDMENT_LINE_KEY).limit(9)
    batches = [
        t.emendas,
        few.withColumn("data_carga", day).withColumn("codigo_ibge", F.lit(known[0])),  # lines move
        few.withColumn("data_carga", day + F.expr("INTERVAL 1 DAY")).withColumn("codigo_ibge", F.lit(None).cast("string")),
        few.withColumn("data_carga", day + F.expr("INTERVAL 2 DAYS")).withColumn("valor_pago", F.lit(None).cast("decimal(15,2)"))
           .withColumn("codigo_ibge", F.lit(known[1])),
        t.emendas.limit(40)]  # repeats change nothing
    seen, before = None, None
    for number, batch in enumerate(batches):
        seen = batch if seen is None else seen.unionByName(batch)
        changes = AmendmentUpkeep(spark, scratch, t.municipios, buckets=3).apply(batch)
        kept = AmendmentUpkeep(spark, scratch, t.municipios)
        full = summarize_amendments(current_amendment_lines(seen), t.municipios)
        assert kept.totals.buckets == 3 and _same(kept.totals.read(), full)
        assert _same(kept.lines.read(), current_amendment_lines(seen))
        assert (changes.count() == 0) == (number == 4)
        if before is not None:  # the old summary with the changes applied is the new one
            after = changes.where("acao <> 'delete'").select("codigo_ibge", "ano_loa", *[F.col(f"{m}_depois").alias(m) for m in MEASURES])
            left = before.join(changes, ["codigo_ibge", "ano_loa"], "left_anti")
            assert _same(left.unionByName(after.select(*left.columns)), full)
        before = kept.totals.read()


def test_merge_keeps_the_files_of_other_buckets(spark, odd, scratch):
    rows = current_amendment_lines(Tables(spark, odd).emendas)
    run = lambda batch: run_load(spark, root=scratch, table="linhas", source="P04", raw=batch, accepted=batch,
                                 rejected=None, keys=AMENDMENT_LINE_KEY, bucketed=True)
    run(rows)
    before = published_parts(spark, scratch, "linhas")
    one = rows.orderBy(*AMENDMENT_LINE_KEY).limit(1).withColumn("acao", F.lit("changed"))
    assert (run(one).inserted, run(one).updated) == (0, 1)
    after = published_parts(spark, scratch, "linhas")
    assert len(before) == 4 and sum(before[b] != after[b] for b in before) == 1
    want = rows.join(one, AMENDMENT_LINE_KEY, "left_anti").unionByName(one)
    assert _same(read_published(spark, scratch, "linhas"), want)


def test_upsert_job_writes_latest_lines(spark, odd, scratch):
    first, second = run_upsert_amendments(spark, odd, scratch)
    lines = current_amendment_lines(Tables(spark, odd).emendas)
    assert first.inserted + second.inserted == lines.count() and second.updated > 0
    assert _same(lines, read_published(spark, scratch, "emendas_estado").drop("created_at", "updated_at"))


def test_the_latest_extract_of_a_key_decides(spark, scratch):
    def load(rows, refused=()):
        make = lambda r: spark.createDataFrame(list(r), "k int, v string, dia string").select(
            "k", "v", F.col("dia").cast("timestamp_ntz").alias("data_carga"))
        run_load(spark, root=scratch, table="t", source="P04", raw=make([*rows, *refused]), accepted=make(rows),
                 rejected=make(refused).withColumn("motivos", F.array(F.lit("x"))), keys=["k"])
        return sorted((r.k, r.v) for r in read_published(spark, scratch, "t").collect())

    assert load([(1, "a", "2024-02-01"), (2, "b", "2024-02-01"), (3, "c", "2024-02-01")]) == [(1, "a"), (2, "b"), (3, "c")]
    assert load([(1, "old", "2024-01-01"), (2, "new", "2024-03-01")]) == [(1, "a"), (2, "new"), (3, "c")]
    # A refused row removes what it restates, but nothing newer.
    assert load([], [(3, "bad", "2024-03-01"), (2, "bad", "2024-02-15")]) == [(1, "a"), (2, "new")]


@pytest.mark.parametrize("step", ["write_snapshot", "publish"])
def test_log_and_data_agree_wherever_a_run_stops(spark, scratch, monkeypatch, step):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    run = lambda batch: run_load(spark, root=scratch, table="t", source="P04", raw=batch, accepted=batch, rejected=None, keys=["k"])
    run(rows)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loader, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run(rows.withColumn("k", F.col("k") + 10))
    log = read_audit(spark, scratch).orderBy("id").collect()
    assert [r.status for r in log] == ["Sucesso", "Falha"] and log[1].erro_mensagem == "stopped"
    assert read_published(spark, scratch, "t").count() == sum(r.registros_inseridos or 0 for r in log)
    # Data and log entry are one file, so a reader sees both or neither.
    files = snapshots.read_log(spark, scratch).where("auditoria.status = 'Sucesso' OR tabela = 't'").select(F.input_file_name())
    assert files.count() == 2 and files.distinct().count() == 1
