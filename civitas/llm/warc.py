"""WARC archives in which repeated payloads are stored once.

Records are compared by payload digest.  Of equal payloads, one record stays a
``response``; the others become ``revisit`` records that refer to it and carry
no payload (WARC 1.1, profile "identical payload digest").  Only the headers
(id, digest, length) are shuffled to decide that.  Each record is then written
with fresh headers.

A WARC record ends with two line breaks, so Spark's text writer, with these as
its line separator, writes archives: in parallel, to any file system, and
complete or not at all.  Files are gzip members and are read back by the
length that each header states.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import work_dir

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes per archive file, on average.  One task reads a file as a whole.
FILE_BYTES = 16 << 20
DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = """record_id string, record_type string, target_uri string, date string, payload_digest string,
    refers_to string, content_length long, payload_matches boolean"""


def resolve_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """The record that each repeated payload refers to.

    ``records`` has ``record_id``, ``digest`` and ``bytes``.  Among records with one
    digest and at least ``min_bytes``, all but that with the largest id revisit
    it.  Returns ``record_id``, ``digest`` and ``refers_to`` of the revisits; an id
    may occur with several payloads.
    """
    large = records.where(F.col("bytes") >= min_bytes)
    originals = (large.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.min("record_id").alias("first"))
                 .where("first < refers_to").select("digest", "refers_to"))
    return large.join(originals, "digest").where("record_id <> refers_to").select("record_id", "digest", "refers_to")


def _header(*fields: tuple[str, object]):
    """Header lines; fields whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *[F.coalesce(x, F.lit("")) for x in lines], F.lit(CRLF))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", date: str | None = None, min_bytes: int = 1000,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per page into a new folder, repeated payloads once.

    ``page_id`` must be an integer and names the record.  A null payload is
    empty; a null url leaves the target out.  Payloads under ``min_bytes`` are
    always stored.  Rows with the same id and payload are stored alike; rows
    without an id are stored and never referred to.  ``date`` names a string
    column with the time of capture; without it the epoch is written.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("record_id"), body.alias("body"), F.octet_length(body).alias("bytes"),
        # A line break in a url would start a new header field.
        F.regexp_replace(F.col(url), r"\s+", "%20").alias("uri"),
        (F.col(date) if date else F.lit(DATE)).alias("date"), F.sha1(body.cast("binary")).alias("digest"))
    run = work_dir(spark, "warc_headers")
    rows.select("record_id", "digest", "bytes").write.parquet(f"{run}/headers")
    headers = spark.read.parquet(f"{run}/headers")
    n, total = headers.agg(F.count("*"), F.sum("bytes")).first()
    revisits = resolve_revisits(headers, min_bytes).distinct()
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    revisit, stored = F.col("refers_to").isNotNull(), F.when(F.col("refers_to").isNull(), F.col("body")).otherwise("")
    record = F.concat(_header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(urn(F.col("record_id")), F.lit("<urn:page:none>"))),
        ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", urn(F.col("refers_to"))), ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length(stored).cast("string"))), stored)
    per_file = max(1, int(file_bytes * (n or 1) // max(total or 1, 1)))
    (rows.join(revisits.hint("shuffle_hash"), ["record_id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        if data[start + size:start + size + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield fields, data[start:start + size]
        at = start + size + 4


def unpack(data: bytes) -> bytes:
    """The content of a file of one or more gzip members; other files as they are."""
    if not data.startswith(b"\x1f\x8b"):
        return data
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in a folder.

    ``payload_matches`` tells whether a stored payload has the digest that its
    header states (null for revisits).  ``with_payload`` adds the bytes.
    """
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")
    names = [c.split()[0] for c in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                for fields, block in parse_records(unpack(content.as_py())):
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    stored = fields["warc-type"] == "response"
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                                 fields.get("warc-date"), digest, fields.get("warc-refers-to"), len(block),
                                 hashlib.sha1(block).hexdigest() == digest if stored else None)
                                + ((block if stored else None,) if with_payload else ()))
                if rows:
                    types = [pa.string()] * 6 + [pa.int64(), pa.bool_()] + [pa.binary()] * with_payload
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives, read them back, and resolve each
    revisit to the response that holds its payload."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    run = work_dir(spark, "archive_records")
    read_archives(spark, folder).write.parquet(run)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    records = spark.read.parquet(run).withColumn("page_id", number("record_id")).withColumn("refers_to", number("refers_to"))
    # Only responses that something refers to are joined.
    wanted = records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct()
    originals = (records.where("record_type = 'response'").join(wanted, "page_id", "left_semi")
                 .select(F.col("page_id").alias("original"), F.col("payload_digest").alias("original_digest"),
                         F.col("content_length").alias("original_bytes")).distinct())
    return (records.join(originals, (F.col("refers_to") == F.col("original")) & (F.col("payload_digest") == F.col("original_digest")), "left")
            .select("page_id", F.coalesce("original_bytes", "content_length").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to", "payload_matches"))
