import random

from pyspark.sql import functions as F

from civitas.plans.current import current_amendment_lines
from civitas.plans.marts import AMENDMENTS_BY_MUNICIPALITY_SQL, summarize_amendments
from civitas.sources.raw import RAW_SCHEMAS, Tables
from civitas.streaming.amendments import (STREAMING_AMENDMENT_UPSERT_SQL, AmendmentStream,
                                          streaming_amendment_totals, streaming_amendment_upsert)
from tests.helpers import assert_same_rows, duckdb_connection


def test_stream_over_table_matches_reference(spark, sf):
    con = duckdb_connection(sf)
    assert_same_rows(streaming_amendment_upsert(spark, sf), con, STREAMING_AMENDMENT_UPSERT_SQL)
    assert_same_rows(streaming_amendment_totals(spark, sf), con, AMENDMENTS_BY_MUNICIPALITY_SQL)


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, RAW_SCHEMAS["emendas"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_out_of_order_files_late_rows_and_restart(spark, odd, scratch):
    """Land the odd emendas rows as shuffled files, stop the stream midway,
    restart it, and compare with the batch computation."""
    emendas = Tables(spark, odd).emendas
    rows = emendas.collect()
    random.Random(7).shuffle(rows)
    chunks = [rows[i::6] for i in range(6)]
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    munis = Tables(spark, odd).municipios
    for i, chunk in enumerate(chunks[:3]):
        _land(spark, chunk, landing, f"part-{i}")
    AmendmentStream(spark, landing, state, ckpt, munis, max_files_per_trigger=1).run_available()
    for i, chunk in enumerate(chunks[3:], start=3):
        _land(spark, chunk, landing, f"part-{i}")
    # A late file repeating old rows must change nothing.
    _land(spark, rows[:50], landing, "part-late")
    stream = AmendmentStream(spark, landing, state, ckpt, munis, max_files_per_trigger=2)
    stream.run_available()
    want_lines = current_amendment_lines(emendas).select(*stream.lines().columns)
    got_lines = stream.lines()
    assert got_lines.exceptAll(want_lines).count() == 0 and want_lines.exceptAll(got_lines).count() == 0
    want_totals = summarize_amendments(current_amendment_lines(emendas), munis)
    got_totals = stream.totals().select(*want_totals.columns)
    assert got_totals.exceptAll(want_totals).count() == 0
    assert want_totals.exceptAll(got_totals).count() == 0


def test_replayed_micro_batch_is_applied_once(spark, odd, scratch):
    emendas = Tables(spark, odd).emendas
    munis = Tables(spark, odd).municipios
    stream = AmendmentStream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt", munis)
    first, second = emendas.randomSplit([0.5, 0.5], seed=11)
    stream.apply_batch(first, 0)
    stream.apply_batch(second, 1)
    before = stream.totals().collect()
    # A replay of batch 1 (as after a failure before its commit) changes nothing.
    stream.apply_batch(second, 1)
    assert sorted(stream.totals().collect()) == sorted(before)
    want = summarize_amendments(current_amendment_lines(emendas), munis)
    assert stream.totals().select(*want.columns).exceptAll(want).count() == 0


def test_batch_that_broke_off_before_publishing_is_written_again(spark, odd, scratch, monkeypatch):
    import pytest

    from civitas.plans import upkeep

    emendas, munis = Tables(spark, odd).emendas, Tables(spark, odd).municipios
    emendas.write.parquet(f"{scratch}/landing")
    stream = lambda: AmendmentStream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt", munis)

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "publish", stop)
        with pytest.raises(Exception, match="stopped before publishing"):
            stream().run_available()
    stream().run_available()
    want = summarize_amendments(current_amendment_lines(emendas), munis)
    got = stream().totals().select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_table_stored_as_a_folder_of_parts(spark, sf, scratch):
    tables = Tables(spark, sf)
    tables.emendas.repartition(3).write.parquet(f"{scratch}/emendas.parquet")
    tables.municipios.write.parquet(f"{scratch}/municipios.parquet")
    for query in (streaming_amendment_upsert, streaming_amendment_totals):
        one, parts = query(spark, sf), query(spark, scratch)
        assert one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0
