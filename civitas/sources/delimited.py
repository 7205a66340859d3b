"""Delimited source files in Brazilian formats.

Government portals publish ``;``-separated text with ``1.234,56`` numbers
and ``dd/mm/yyyy`` dates.  Files are read with a declared schema and the
``pt-BR`` locale, so numbers parse exactly as decimals; a line that does not
fit the schema (too few fields, a non-numeric amount) is kept aside with its
raw text in ``linha_invalida`` instead of failing the read or being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.sources.raw import RAW_SCHEMAS

INVALID_LINE = "linha_invalida"
BR_TIMESTAMP = "dd/MM/yyyy HH:mm:ss.SSSSSS"
BR_DATE = "dd/MM/yyyy"


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ";",
                   encoding: str = "UTF-8", locale: str = "pt-BR",
                   timestamp_format: str = BR_TIMESTAMP, date_format: str = BR_DATE,
                   line_breaks: bool = False) -> DataFrame:
    """Read delimited files with a header into ``schema`` plus ``linha_invalida``.

    Quoted fields may contain the separator and doubled quotes; an empty field
    is null and outer spaces stay.  Large files are read by several tasks.  Set
    ``line_breaks`` for files whose quoted fields hold line breaks; each of those
    is read by one task.  Well-formed lines have a null ``linha_invalida``.
    """
    return (spark.read.schema(f"{schema}, {INVALID_LINE} string")
            .option("header", "true").option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("locale", locale).option("timestampNTZFormat", timestamp_format)
            .option("dateFormat", date_format).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", INVALID_LINE).option("recursiveFileLookup", "true")
            .csv(path))


def read_amendments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Amendment extract files in the declared ``emendas`` layout."""
    return read_delimited(spark, path, RAW_SCHEMAS["emendas"])
