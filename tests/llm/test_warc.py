import hashlib

from pyspark.sql import functions as F

from civitas.llm.warc import archived_pages, read_archives, write_archives
from civitas.session import work_dir


def test_archives_round_trip(spark):
    big, other = "né\r\n\r\nWARC/1.1\r\n" * 100, "b" * 1000
    pages = [(1, "http://a/1", big, 0), (2, "http://a/2", big, 0), (9, "http://a/ 9\r\nX: y", big, 0), (3, None, "small", 0),
             (4, "http://a/4", "small", 0), (5, "http://a/5", None, 0), (6, "http://a/6", "", 0), (7, "u", other, 0),
             (8, "u", other[1:], 0), (10, "u", other[1:], 0), (None, "u", "no id", 0), (11, "u", "x" * 3_000_000, 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest int").repartition(3)
    folder = work_dir(spark, "warc-test")
    write_archives(spark, df, folder, file_bytes=3000)
    rows = {r.record_id: r for r in read_archives(spark, folder, with_payload=True).collect()}
    assert len(rows) == len(pages)
    for page, url, html, _ in pages:
        r, body = rows[f"<urn:page:{'none' if page is None else page}>"], (html or "").encode()
        assert r.payload_digest == hashlib.sha1(body).hexdigest()
        if page in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:9>", None)
        else:
            assert (r.record_type, r.refers_to, r.payload, r.payload_matches) == ("response", None, body, True)
    assert rows["<urn:page:9>"].target_uri == "http://a/%209%20X:%20y" and rows["<urn:page:3>"].target_uri is None
    assert spark.read.format("binaryFile").load(folder).count() > 3


def test_page_captured_with_two_payloads(spark):
    shared, single = "a" * 1000, "b" * 1000
    pages = spark.createDataFrame([(1, "u", shared), (1, "u", single), (2, "u", shared)], "page_id long, url string, html string")
    folder = work_dir(spark, "warc-twice")
    write_archives(spark, pages, folder)
    rows = read_archives(spark, folder, with_payload=True).collect()
    assert sorted(r.record_type for r in rows) == ["response", "response", "revisit"]
    assert {bytes(r.payload).decode() for r in rows if r.payload} == {shared, single}


def test_empty_table(spark):
    folder = work_dir(spark, "warc-empty")
    write_archives(spark, spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_pages_resolve_to_their_payload(spark, sf):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    last = {}
    for page, body in sorted(pages.items()):
        last[body] = page
    rows = archived_pages(spark, sf).collect()
    assert len(rows) == len(pages)
    for r in rows:
        body = pages[r.page_id]
        original = last[body] if len(body) >= 1000 and last[body] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(body), hashlib.sha1(body).hexdigest(), "revisit" if original is not None else "response", original)
