"""Current versions of raw rows.

Raw extracts are append-only histories: a line, work or account reappears in
later extracts with restated values.  These helpers pick the version that
counts, always with a deterministic order, so reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.latest import latest_rows

AMENDMENT_LINE_KEY = ["numero_emenda", "localidade_gasto"]
VOTE_KEY = ["sq_candidato", "turno", "codigo_ibge", "zona_eleitoral"]


def current_amendment_lines(emendas: DataFrame) -> DataFrame:
    """Per amendment line (number, destination) the row of the latest extract."""
    return latest_rows(emendas, AMENDMENT_LINE_KEY, [F.col("data_carga").desc()])


def source_priority(fonte_col: str = "fonte"):
    """E01 (the electoral court's own repository) before E03, then others."""
    c = F.col(fonte_col)
    return F.when(c == "E01", 0).when(c == "E03", 1).otherwise(2)


def preferred_candidacies(candidaturas: DataFrame) -> DataFrame:
    """One row per candidacy: source E01 before E03, then the latest load."""
    return latest_rows(candidaturas, ["sq_candidato"],
                       [source_priority().asc(), F.col("data_carga").desc()])


def current_votes(votacao: DataFrame) -> DataFrame:
    """Latest restatement of every zone row and total row (null zone)."""
    return latest_rows(votacao, VOTE_KEY, [F.col("data_carga").desc()])


def current_demography(demografia: DataFrame) -> DataFrame:
    """Per (municipality, year, source), null sources equal, the latest load."""
    return latest_rows(demografia, ["codigo_ibge", "ano_referencia", "fonte_dado"],
                       [F.col("data_carga").desc()])


def current_finances(financas: DataFrame) -> DataFrame:
    """Per (municipality, year) the latest load."""
    return latest_rows(financas, ["codigo_ibge", "ano"], [F.col("data_carga").desc()])


def current_works(obras: DataFrame) -> DataFrame:
    """Per public work the latest monthly snapshot."""
    return latest_rows(obras, ["id_obra_externo"], [F.col("data_carga").desc()])


def latest_demography(demografia: DataFrame) -> DataFrame:
    """Per municipality its latest demography row as a whole row.

    Highest year first, then the later load, then source ascending with
    nulls last; values are never filled in from older rows.
    """
    return latest_rows(demografia, ["codigo_ibge"], [
        F.col("ano_referencia").desc(), F.col("data_carga").desc(),
        F.col("fonte_dado").asc_nulls_last()])


def latest_finances(financas: DataFrame) -> DataFrame:
    """Per municipality its latest finance row (highest year, then later load)."""
    return latest_rows(financas, ["codigo_ibge"], [F.col("ano").desc(), F.col("data_carga").desc()])


def latest_management(gestao: DataFrame) -> DataFrame:
    """Per municipality its latest administration survey row."""
    return latest_rows(gestao, ["codigo_ibge"], [F.col("ano").desc(), F.col("data_carga").desc()])
