"""Party memberships: spells from membership-list snapshots, the current
party of each voter, the membership history load, and the grouping of voter
ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.ids import hash_person_id
from civitas.functions.text import upper_trim
from civitas.operators.graph import connected_components
from civitas.operators.latest import latest_rows
from civitas.session import work_dir
from civitas.sources.raw import Tables

ACTIVE = ["REGULAR", "SUB JUDICE"]


def membership_spells(filiacoes: DataFrame) -> DataFrame:
    """Spells of one party from dated observations (a type-2 history).

    Each (voter, extraction date) keeps one party (latest joining date, nulls
    lowest, then party ascending); a spell is a run of consecutive
    observations with the same party, ``[inicio, fim)``, ``fim`` being the
    start of the voter's next spell.  The first reduction bounds the window
    to one row per voter and snapshot date.
    """
    obs = (filiacoes.where(F.col("situacao_registro").isin(ACTIVE))
           .select("titulo_eleitor", "data_extracao", "data_filiacao",
                   upper_trim(F.col("sigla_partido")).alias("sigla_partido")))
    one = latest_rows(obs, ["titulo_eleitor", "data_extracao"],
                      [F.col("data_filiacao").desc_nulls_last(), F.col("sigla_partido").asc()])
    w = Window.partitionBy("titulo_eleitor").orderBy("data_extracao")
    starts = (one.withColumn("__prev", F.lag("sigla_partido").over(w))
              .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("sigla_partido"))))
    return starts.select("titulo_eleitor", "sigla_partido", F.col("data_extracao").alias("inicio"),
                         F.lead("data_extracao").over(w).alias("fim"))


def validity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party-membership spells per voter from the membership lists."""
    return membership_spells(Tables(spark, tables_dir).filiacoes)


def current_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent open membership of each voter."""
    f = Tables(spark, tables_dir).filiacoes
    open_rows = f.where(F.col("situacao_registro").isin(ACTIVE) & F.col("data_desfiliacao").isNull())
    open_rows = open_rows.withColumn("sigla_partido", upper_trim(F.col("sigla_partido")))
    latest = latest_rows(open_rows, ["titulo_eleitor"], [
        F.col("data_extracao").desc(), F.col("data_filiacao").desc_nulls_last(),
        F.col("sigla_partido").asc()])
    return latest.select("titulo_eleitor", "sigla_partido", "data_filiacao", "data_extracao")


def membership_history(filiacoes: DataFrame) -> DataFrame:
    """One spell per (voter, party, joining date) with its end when known."""
    f = (filiacoes.where(F.col("data_filiacao").isNotNull())
         .withColumn("sigla_partido", upper_trim(F.col("sigla_partido"))))
    # Latest extraction first, then the alphabetically first status: the
    # minimum of (-days, status).
    newest = F.struct((-F.unix_date("data_extracao")).alias("d"),
                      F.col("situacao_registro").alias("s"))
    g = f.groupBy("titulo_eleitor", "sigla_partido", "data_filiacao").agg(
        F.max("data_desfiliacao").alias("data_desfiliacao"),
        F.min(newest).alias("__newest"),
        F.max("data_extracao").alias("ultima_extracao"))
    return g.select("titulo_eleitor", "sigla_partido", "data_filiacao", "data_desfiliacao",
                    F.col("__newest.s").alias("situacao_registro"), "ultima_extracao")


def load_party_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership history rows built from the membership-list snapshots."""
    return membership_history(Tables(spark, tables_dir).filiacoes)


def person_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids grouped into people through shared hashed tax numbers,
    transitively; each group is named by its smallest voter id."""
    t = Tables(spark, tables_dir)
    c = t.candidaturas.select(F.trim("titulo_eleitor").alias("node"),
                              hash_person_id(F.col("cpf")).alias("key"))
    f = t.filiacoes.select(F.trim("titulo_eleitor").alias("node"))
    nonempty = F.col("node").isNotNull() & (F.col("node") != "")
    # Links and nodes are read by every step; they are written once to the
    # shared folder (one scan and one hashing of the candidacies).
    run = work_dir(spark, "person_entity_resolution")
    c.where(nonempty).write.parquet(f"{run}/links")
    c = spark.read.parquet(f"{run}/links")
    nodes = c.select("node").unionByName(f.where(nonempty)).distinct()
    links = c.where(F.col("key").isNotNull())
    # Labels are both counted and returned, so they are written once as well.
    connected_components(spark, nodes, links).write.parquet(f"{run}/labels")
    labels = spark.read.parquet(f"{run}/labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("componente_tamanho"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("titulo_eleitor"), F.col("label").alias("pessoa"), "componente_tamanho")


# ------------------------------------------------------------ reference SQL

VALIDITY_HISTORY_SQL = """
WITH o AS (SELECT titulo_eleitor, data_extracao, data_filiacao, upper(trim(sigla_partido)) AS p
           FROM filiacoes WHERE situacao_registro IN ('REGULAR', 'SUB JUDICE')),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY titulo_eleitor, data_extracao
          ORDER BY data_filiacao DESC NULLS LAST, p ASC) AS k FROM o) WHERE k = 1),
s AS (SELECT *, lag(p) OVER (PARTITION BY titulo_eleitor ORDER BY data_extracao) AS prev FROM one),
st AS (SELECT * FROM s WHERE prev IS NULL OR prev <> p)
SELECT titulo_eleitor, p AS sigla_partido, data_extracao AS inicio,
       lead(data_extracao) OVER (PARTITION BY titulo_eleitor ORDER BY data_extracao) AS fim
FROM st
"""

CURRENT_PARTY_SQL = """
WITH o AS (SELECT titulo_eleitor, upper(trim(sigla_partido)) AS sigla_partido, data_filiacao,
                  data_extracao FROM filiacoes
           WHERE situacao_registro IN ('REGULAR', 'SUB JUDICE') AND data_desfiliacao IS NULL)
SELECT titulo_eleitor, sigla_partido, data_filiacao, data_extracao FROM (
  SELECT *, row_number() OVER (PARTITION BY titulo_eleitor ORDER BY data_extracao DESC,
    data_filiacao DESC NULLS LAST, sigla_partido ASC) AS k FROM o) WHERE k = 1
"""

LOAD_PARTY_MEMBERSHIPS_SQL = """
WITH f AS (SELECT *, upper(trim(sigla_partido)) AS p FROM filiacoes WHERE data_filiacao IS NOT NULL)
SELECT titulo_eleitor, p AS sigla_partido, data_filiacao, max(data_desfiliacao) AS data_desfiliacao,
       min(situacao_registro) FILTER (WHERE data_extracao = mx) AS situacao_registro,
       max(data_extracao) AS ultima_extracao
FROM (SELECT *, max(data_extracao) OVER (PARTITION BY titulo_eleitor, p, data_filiacao) AS mx FROM f)
GROUP BY titulo_eleitor, p, data_filiacao
"""


def run_load_party_memberships(spark: SparkSession, tables_dir: str, root: str):
    """Write the membership history (merged by voter, party and joining date)
    and append a load-audit row."""
    from civitas.warehouse.loader import run_load

    t = Tables(spark, tables_dir)
    return run_load(spark, root=root, table="hist_filiacao_partidaria", source="E01",
                    raw=t.filiacoes, accepted=membership_history(t.filiacoes), rejected=None,
                    keys=["titulo_eleitor", "sigla_partido", "data_filiacao"])
