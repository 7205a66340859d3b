"""One profile row per politician, across all their voter ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import upper_trim
from civitas.operators.latest import latest_rows
from civitas.plans.current import current_amendment_lines, preferred_candidacies
from civitas.plans.elections import PREFERRED_CANDIDACIES_SQL, VOTE_TOTALS_SQL, totals_from_votes
from civitas.plans.history import terms_of_office
from civitas.plans.memberships import CURRENT_PARTY_SQL, current_party, person_entity_resolution
from civitas.plans.people import AUTHOR_FALLBACK_SQL, HASH_PERSON_ID_SQL, resolve_authors
from civitas.session import work_dir
from civitas.sources.raw import Tables
from civitas.warehouse.snapshots import new_run_id, publish, write_snapshot


def politician_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party, candidacies, terms, votes and authored amendments of everyone who ever ran.

    Each part is added up per person before it is joined, so a person with many
    votes or amendments is one row in every join.
    """
    t, folder = Tables(spark, tables_dir), work_dir(spark, "politician_profile")
    person_entity_resolution(spark, tables_dir).select("titulo_eleitor", "pessoa").write.parquet(f"{folder}/people")
    people = spark.read.parquet(f"{folder}/people")

    def with_person(rows: DataFrame) -> DataFrame:
        return rows.withColumn("titulo_eleitor", F.trim("titulo_eleitor")).join(people, "titulo_eleitor")

    ran = with_person(preferred_candidacies(t.candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "ano_eleicao", "codigo_cargo", "codigo_ibge", "codigo_uf", "titulo_eleitor",
        "nome_completo", upper_trim(F.col("sigla_partido")).alias("sigla_partido"), "situacao_turno")))
    latest = F.max_by(F.struct("nome_completo", "sigla_partido"), F.struct("ano_eleicao", "sq_candidato"))
    base = ran.groupBy("pessoa").agg(latest.alias("ultima"), F.count("*").alias("candidaturas"))

    party = latest_rows(with_person(current_party(spark, tables_dir)), ["pessoa"], [
        F.col("data_extracao").desc(), F.col("data_filiacao").desc_nulls_last(), F.col("sigla_partido").asc()])
    terms = terms_of_office(ran.drop("pessoa"), people).groupBy("pessoa").agg(F.count("*").alias("mandatos"))
    votes = totals_from_votes(t.votacao).where("turno = 1").groupBy("sq_candidato").agg(F.sum("votos").alias("votos"))
    votes = ran.select("pessoa", "sq_candidato").join(votes, "sq_candidato").groupBy("pessoa").agg(F.sum("votos").alias("votos"))
    lines = current_amendment_lines(t.emendas.select(
        "numero_emenda", "localidade_gasto", "data_carga", "nome_autor", "valor_pago"))
    money = (with_person(resolve_authors(lines, t.candidaturas).where("titulo_eleitor IS NOT NULL")).groupBy("pessoa")
             .agg(F.count("*").alias("emendas"), F.sum("valor_pago").alias("total_pago")))

    parts = [party.select("pessoa", F.col("sigla_partido").alias("filiacao")), terms, votes, money]
    joined = reduce(lambda left, right: left.join(right, "pessoa", "left"), parts, base)
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return joined.select(
        "pessoa", F.col("ultima.nome_completo").alias("nome_completo"),
        F.coalesce("filiacao", F.col("ultima.sigla_partido")).alias("sigla_partido"), "candidaturas",
        counted("mandatos"), counted("votos"), counted("emendas"),
        F.coalesce("total_pago", F.lit(0)).cast("decimal(25,2)").alias("total_pago"))


def run_politician_profile(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Publish the profiles as a table under ``root`` and return it."""
    run_id = new_run_id()
    path = write_snapshot(politician_profile(spark, tables_dir), root, "politician_profile", run_id)
    publish(spark, root, {"politician_profile": path}, run_id)
    return spark.read.parquet(path)


POLITICIAN_PROFILE_SQL = f"""
WITH RECURSIVE h AS ({HASH_PERSON_ID_SQL}),
links AS (SELECT DISTINCT trim(c.titulo_eleitor) AS t, h.cpf_hash FROM candidaturas c LEFT JOIN h ON h.cpf = c.cpf
          WHERE trim(c.titulo_eleitor) <> ''),
pares AS (SELECT DISTINCT a.t, b.t AS outro FROM links a JOIN links b ON a.cpf_hash = b.cpf_hash),
alcance(t, outro) AS (SELECT t, t FROM links UNION SELECT a.t, p.outro FROM alcance a JOIN pares p ON a.outro = p.t),
pessoas AS (SELECT t, min(outro) AS pessoa FROM alcance GROUP BY t),
c AS (SELECT p.pessoa, k.* FROM ({PREFERRED_CANDIDACIES_SQL}) k JOIN pessoas p ON p.t = trim(k.titulo_eleitor)),
f AS (SELECT * FROM (SELECT p.pessoa, s.sigla_partido, row_number() OVER (PARTITION BY p.pessoa ORDER BY s.data_extracao DESC,
        s.data_filiacao DESC NULLS LAST, s.sigla_partido) AS k
      FROM ({CURRENT_PARTY_SQL}) s JOIN pessoas p ON p.t = trim(s.titulo_eleitor)) WHERE k = 1),
v AS (SELECT c.pessoa, sum(x.votos) AS votos FROM ({VOTE_TOTALS_SQL}) x JOIN c USING (sq_candidato) WHERE x.turno = 1 GROUP BY 1),
e AS (SELECT p.pessoa, count(*) AS emendas, sum(l.valor_pago) AS total
      FROM ({AUTHOR_FALLBACK_SQL}) a JOIN pessoas p ON p.t = trim(a.titulo_eleitor)
      JOIN (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto ORDER BY data_carga DESC) AS k FROM emendas) l
        ON l.k = 1 AND l.numero_emenda = a.numero_emenda AND l.localidade_gasto = a.localidade_gasto GROUP BY 1),
b AS (SELECT pessoa, arg_max(struct_pack(n := nome_completo, s := upper(trim(sigla_partido))), (ano_eleicao, sq_candidato)) AS u,
             count(*) AS candidaturas,
             count(*) FILTER (WHERE codigo_cargo IN (3, 5, 6, 7, 8, 11, 13) AND upper(trim(situacao_turno)) LIKE 'ELEITO%') AS mandatos
      FROM c GROUP BY 1)
SELECT b.pessoa, b.u.n, coalesce(f.sigla_partido, b.u.s), b.candidaturas, b.mandatos, coalesce(v.votos, 0), coalesce(e.emendas, 0),
       coalesce(e.total, 0)
FROM b LEFT JOIN f USING (pessoa) LEFT JOIN v USING (pessoa) LEFT JOIN e USING (pessoa)
"""
