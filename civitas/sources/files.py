"""Landing folders: file fingerprints and the files still due for loading."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from urllib.parse import quote, urlparse

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: The file a row was read from.  Spark encodes that path as a URI, where a plain
#: "+" stands for itself.
SOURCE_FILE = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
#: Stores whose files are hashed in chunks.
STREAMED = ("file", "hdfs", "s3", "gs", "abfs", "abfss")
CHUNK = 8 << 20


def _path_part(folder: str) -> str:
    """The path component of a folder given as a plain path or a URI."""
    parsed = urlparse(folder)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.path
    return os.path.abspath(folder)


def relative_path(path_col: str, folder: str):
    """The part of a file URI after ``folder/``."""
    prefix = _path_part(folder).rstrip("/") + "/"
    return F.expr("substr({0}, instr({0}, '{1}') + {2})".format(
        path_col, prefix.replace("'", "''"), len(prefix)))


def _open(path: str):
    """A binary stream over a file named by an unencoded URI."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return open("/" + rest.lstrip("/"), "rb")
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_stream(name)


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for path in batch.column("path").to_pylist():
            digest = hashlib.sha256()
            with _open(path) as stream:
                while chunk := stream.read(CHUNK):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("caminho"), batch.column("bytes"), pa.array(digests, pa.string())],
                                         names=["caminho", "bytes", "sha256"])


def fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path (relative to ``folder``), size and SHA-256 of every file, recursively.

    Files are listed by Spark and hashed on the executors in chunks, so their
    size doesn't matter.  In stores other than ``STREAMED`` Spark reads each file
    as one value, which must be under 2 GB.  Hidden files (``.name``, ``_name``)
    are skipped.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = [relative_path("path", folder).alias("caminho"), F.col("length").cast("bigint").alias("bytes")]
    scheme = urlparse(folder).scheme or urlparse(spark.conf.get("spark.hadoop.fs.defaultFS", "file:")).scheme
    if scheme in STREAMED:
        return files.select("path", *named).mapInArrow(_hash_files, "caminho string, bytes bigint, sha256 string")
    return files.select(*named, F.sha2(F.col("content"), 256).alias("sha256"))


def due_files(landed: DataFrame, audit: DataFrame | None) -> DataFrame:
    """Landed files (``caminho``, ``sha256``) without a successful load of
    that exact content; a changed hash makes a file due again."""
    if audit is None:
        return landed
    ok = (audit.where(F.lower(F.trim("status")) == "sucesso")
          .select(F.col("arquivo_origem").alias("caminho"), F.col("hash_arquivo").alias("sha256"))
          .distinct())
    return landed.join(ok, ["caminho", "sha256"], "left_anti")
