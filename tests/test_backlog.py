"""The backlog loader reads every due file, whatever its name."""

import hashlib
import os

import pytest

from civitas.plans import backlog
from civitas.sources import files
from civitas.sources.raw import Tables
from civitas.warehouse.audit import read_audit

NAMES = ["emendas março 1.parquet", "100%25 + a.parquet", "a,b[1]{2}.parquet", "plain.parquet"]


def _land(spark, emendas, folder):
    """One file per name, the last in a folder with an accent."""
    os.makedirs(f"{folder}/são joão")
    parts = emendas.randomSplit([1.0] * len(NAMES), seed=3)
    for name, part in zip(NAMES, parts):
        part.coalesce(1).write.parquet(f"{folder}-tmp/{hashlib.md5(name.encode()).hexdigest()}")
        source = f"{folder}-tmp/{hashlib.md5(name.encode()).hexdigest()}"
        file = next(x for x in os.listdir(source) if x.startswith("part-"))
        os.link(f"{source}/{file}", f"{folder}/{'são joão/' if name == NAMES[-1] else ''}{name}")


def test_names_with_spaces_accents_and_signs_load_fully(spark, odd, scratch):
    t = Tables(spark, odd)
    _land(spark, t.emendas, f"{scratch}/land ing")
    assert backlog.load_amendment_backlog(spark, f"{scratch}/land ing", f"{scratch}/wh", t.municipios) == len(NAMES)
    rows = read_audit(spark, f"{scratch}/wh").collect()
    assert sum(r.registros_brutos for r in rows) == t.emendas.count() and len(rows) == len(NAMES)
    assert backlog.load_amendment_backlog(spark, f"{scratch}/land ing", f"{scratch}/wh", t.municipios) == 0


def test_a_due_file_that_is_not_read_fails_the_run(spark, odd, scratch, monkeypatch):
    t = Tables(spark, odd)
    _land(spark, t.emendas, f"{scratch}/landing")
    monkeypatch.setattr(backlog, "SOURCE_FILE", "'file:/elsewhere/x.parquet'")
    with pytest.raises(RuntimeError, match="not read"):
        backlog.load_amendment_backlog(spark, f"{scratch}/landing", f"{scratch}/wh", t.municipios)


def test_hashes_equal_hashlib(spark, scratch):
    data = os.urandom(100_000)
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/big 1.bin", "wb") as file:
        file.write(data)
    row = files.fingerprint_files(spark, f"{scratch}/in").first()
    assert (row.caminho, row.bytes, row.sha256) == ("big 1.bin", len(data), hashlib.sha256(data).hexdigest())
