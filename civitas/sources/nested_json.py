"""Nested JSON vote responses flattened to one row per count.

The electoral API answers per candidacy with rounds, each holding
municipalities, each holding zone or total counts.  The files are read with
a declared nested schema and flattened with ``inline`` (one generator per
level), so every file is split across tasks and no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT = "struct<zona_eleitoral:smallint,votos:int,situacao:string,data_carga:timestamp_ntz>"
MUNICIPALITY = f"struct<codigo_ibge:string,contagens:array<{COUNT}>>"
ROUND = f"struct<turno:smallint,municipios:array<{MUNICIPALITY}>>"
VOTE_RESPONSE_SCHEMA = (f"sq_candidato bigint, ano_eleicao smallint, codigo_cargo smallint, "
                        f"turnos array<{ROUND}>")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_vote_responses(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per zone or total count of the JSON-lines responses."""
    raw = (spark.read.schema(VOTE_RESPONSE_SCHEMA)
           .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
    rounds = raw.select("sq_candidato", "ano_eleicao", "codigo_cargo",
                        F.inline("turnos"))
    munis = rounds.select("sq_candidato", "ano_eleicao", "codigo_cargo", "turno",
                          F.inline("municipios"))
    counts = munis.select("sq_candidato", "ano_eleicao", "codigo_cargo", "turno", "codigo_ibge",
                          F.inline("contagens"))
    return counts.select("sq_candidato", "ano_eleicao", "turno", "codigo_cargo", "codigo_ibge",
                         "zona_eleitoral", "votos", "situacao", "data_carga")
