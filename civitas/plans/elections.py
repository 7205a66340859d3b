"""Election results: vote totals, shares, winners, enrichment, mayors.

Vote rows arrive per candidacy, round, municipality and electoral zone, with
restatements and, for some municipalities, a published municipality total
beside the zone rows.  The published total wins; it is never added to the
zone sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.numeric import ratio
from civitas.functions.text import upper_trim
from civitas.operators.latest import latest_rows
from civitas.plans.sql_helpers import sql_ratio
from civitas.plans.current import VOTE_KEY, current_votes, preferred_candidacies
from civitas.session import checkpoint_dir
from civitas.sources.raw import Tables
from civitas.sources.seeds import offices_df

MAYOR = 11


def totals_from_votes(votacao: DataFrame) -> DataFrame:
    """One total per (candidacy, round, municipality).

    The data is hash-partitioned once on (candidacy, round, municipality):
    that partitioning satisfies both the restatement window (whose key adds
    the zone) and the aggregation, so the rows are shuffled a single time.
    """
    v = votacao.select(*VOTE_KEY, "ano_eleicao", "codigo_cargo", "votos", "data_carga")
    v = v.repartition("sq_candidato", "turno", "codigo_ibge")
    cur = latest_rows(v, VOTE_KEY, [F.col("data_carga").desc()]).where(F.col("votos").isNotNull())
    zone = F.col("zona_eleitoral")
    agg = cur.groupBy("sq_candidato", "turno", "codigo_ibge").agg(
        F.max("ano_eleicao").alias("ano_eleicao"), F.max("codigo_cargo").alias("codigo_cargo"),
        F.count_if(zone.isNull()).alias("__totals"),
        F.max(F.when(zone.isNull(), F.col("votos"))).alias("__total"),
        F.sum(F.when(zone.isNotNull(), F.col("votos"))).alias("__zones"))
    votos = F.when(F.col("__totals") > 0, F.col("__total").cast("bigint")).otherwise(
        F.col("__zones").cast("bigint"))
    return agg.select("ano_eleicao", "codigo_cargo", "sq_candidato", "turno", "codigo_ibge",
                      votos.alias("votos"))


def vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per candidacy, round and municipality; a published total wins."""
    return totals_from_votes(Tables(spark, tables_dir).votacao)


def shares_from_totals(totals: DataFrame) -> DataFrame:
    """Share of the votes of the office in the municipality and round.

    The group sums are aggregated (partial aggregation first) and joined back
    instead of a window, so a municipality with many candidacies is never
    gathered into one task; the small sums side is broadcast by adaptive
    execution when its measured size allows.
    """
    group = ["ano_eleicao", "turno", "codigo_cargo", "codigo_ibge"]
    sums = totals.groupBy(*group).agg(F.sum("votos").alias("__sum"))
    share = F.when(F.col("__sum") != 0, F.col("votos").cast("double") / F.col("__sum"))
    return (totals.join(sums, group, "inner")
            .select("ano_eleicao", "turno", "codigo_cargo", "codigo_ibge", "sq_candidato", "votos",
                    share.alias("participacao")))


def vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidacy's fraction (0 to 1) of its office's votes.

    The totals are read twice (group sums and the join back), so they are
    checkpointed once to the shared folder instead of deduplicating and
    shuffling the raw votes twice.
    """
    checkpoint_dir(spark)
    return shares_from_totals(vote_totals(spark, tables_dir).checkpoint())


def election_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mayoral candidacies with the most votes per municipality, election and
    round; ties all appear."""
    checkpoint_dir(spark)
    votes = Tables(spark, tables_dir).votacao.where(F.col("codigo_cargo") == MAYOR)
    shares = shares_from_totals(totals_from_votes(votes).checkpoint())
    group = ["ano_eleicao", "turno", "codigo_ibge"]
    best = shares.groupBy(*group).agg(F.max("votos").alias("votos"))
    return shares.join(best, [*group, "votos"], "left_semi").select(
        "ano_eleicao", "turno", "codigo_ibge", "sq_candidato", "votos", "participacao")


def star_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vote rows with office name, municipality, state, ballot name and
    party; lookups keep unmatched rows."""
    t = Tables(spark, tables_dir)
    votes = current_votes(t.votacao.select(*VOTE_KEY, "ano_eleicao", "codigo_cargo", "votos",
                                           "data_carga"))
    offices = F.broadcast(offices_df(spark).select(
        F.col("codigo_tse").alias("codigo_cargo"), "nome_cargo"))
    munis = t.municipios.select("codigo_ibge", F.col("nome").alias("nome_municipio"), "sigla_uf")
    cands = preferred_candidacies(t.candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "nome_urna", "sigla_partido")).select(
        "sq_candidato", F.trim("nome_urna").alias("nome_urna"),
        upper_trim(F.col("sigla_partido")).alias("sigla_partido"))
    return (votes.join(offices, "codigo_cargo", "left")
            .join(munis, "codigo_ibge", "left")
            .join(cands, "sq_candidato", "left")
            .select("sq_candidato", "ano_eleicao", "turno", "codigo_cargo", "nome_cargo",
                    "codigo_ibge", "nome_municipio", "sigla_uf", "zona_eleitoral", "votos",
                    "nome_urna", "sigla_partido"))


def current_mayor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elected mayor of the most recent election per municipality."""
    c = preferred_candidacies(Tables(spark, tables_dir).candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "codigo_cargo", "codigo_ibge", "situacao_turno",
        "ano_eleicao", "nome_urna", "sigla_partido"))
    eligible = c.where((F.col("codigo_cargo") == MAYOR) & F.col("codigo_ibge").isNotNull()
                       & (F.trim("situacao_turno") == "ELEITO"))
    latest = latest_rows(eligible, ["codigo_ibge"],
                         [F.col("ano_eleicao").desc(), F.col("sq_candidato").asc()])
    return latest.select("codigo_ibge", "ano_eleicao", "sq_candidato",
                         F.trim("nome_urna").alias("nome_urna"),
                         upper_trim(F.col("sigla_partido")).alias("sigla_partido"))


def campaign_cost_per_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign spending per first-round vote of every candidacy."""
    t = Tables(spark, tables_dir)
    cands = preferred_candidacies(t.candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "ano_eleicao", "codigo_cargo", "despesa_campanha"))
    first_round = (totals_from_votes(t.votacao).where(F.col("turno") == 1)
                   .groupBy("sq_candidato").agg(F.sum("votos").alias("votos")))
    out = cands.join(first_round, "sq_candidato", "left").withColumn(
        "votos", F.coalesce(F.col("votos"), F.lit(0)).cast("bigint"))
    return out.select("sq_candidato", "ano_eleicao", "codigo_cargo", "despesa_campanha", "votos",
                      ratio(F.col("despesa_campanha"), F.col("votos"), "decimal(15,2)")
                      .alias("custo_por_voto"))


# ------------------------------------------------------------ reference SQL

CURRENT_VOTES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sq_candidato, turno, codigo_ibge,
                 zona_eleitoral ORDER BY data_carga DESC) AS rn FROM votacao) WHERE rn = 1
"""

VOTE_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_VOTES_SQL}), kept AS (SELECT * FROM cur WHERE votos IS NOT NULL)
SELECT max(ano_eleicao) AS ano_eleicao, max(codigo_cargo) AS codigo_cargo, sq_candidato, turno,
       codigo_ibge,
       CAST(CASE WHEN count(*) FILTER (WHERE zona_eleitoral IS NULL) > 0
            THEN max(votos) FILTER (WHERE zona_eleitoral IS NULL)
            ELSE sum(votos) FILTER (WHERE zona_eleitoral IS NOT NULL) END AS BIGINT) AS votos
FROM kept GROUP BY sq_candidato, turno, codigo_ibge
"""

VOTE_SHARE_SQL = f"""
WITH t AS ({VOTE_TOTALS_SQL})
SELECT ano_eleicao, turno, codigo_cargo, codigo_ibge, sq_candidato, votos,
       CASE WHEN sum(votos) OVER w <> 0 THEN votos / sum(votos) OVER w END AS participacao
FROM t WINDOW w AS (PARTITION BY ano_eleicao, turno, codigo_cargo, codigo_ibge)
"""

ELECTION_WINNERS_SQL = f"""
WITH s AS ({VOTE_SHARE_SQL}), m AS (SELECT * FROM s WHERE codigo_cargo = 11)
SELECT ano_eleicao, turno, codigo_ibge, sq_candidato, votos, participacao
FROM (SELECT *, max(votos) OVER (PARTITION BY ano_eleicao, turno, codigo_ibge) AS mx FROM m)
WHERE votos = mx
"""

PREFERRED_CANDIDACIES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sq_candidato ORDER BY
    CASE fonte WHEN 'E01' THEN 0 WHEN 'E03' THEN 1 ELSE 2 END, data_carga DESC) AS rn
  FROM candidaturas) WHERE rn = 1
"""

STAR_ENRICH_SQL = f"""
WITH v AS ({CURRENT_VOTES_SQL}), c AS ({PREFERRED_CANDIDACIES_SQL}),
cargo(codigo_tse, nome_cargo) AS (VALUES (11, 'Prefeito'), (12, 'Vice-Prefeito'),
  (13, 'Vereador'), (3, 'Governador'), (4, 'Vice-Governador'), (7, 'Deputado Estadual'),
  (8, 'Deputado Distrital'), (6, 'Deputado Federal'), (5, 'Senador'), (1, 'Presidente'),
  (2, 'Vice-Presidente'))
SELECT v.sq_candidato, v.ano_eleicao, v.turno, v.codigo_cargo, cargo.nome_cargo, v.codigo_ibge,
       m.nome AS nome_municipio, m.sigla_uf, v.zona_eleitoral, v.votos, trim(c.nome_urna) AS nome_urna,
       upper(trim(c.sigla_partido)) AS sigla_partido
FROM v LEFT JOIN cargo ON v.codigo_cargo = cargo.codigo_tse
LEFT JOIN municipios m ON v.codigo_ibge = m.codigo_ibge
LEFT JOIN c ON v.sq_candidato = c.sq_candidato
"""

CURRENT_MAYOR_SQL = f"""
WITH c AS ({PREFERRED_CANDIDACIES_SQL}),
e AS (SELECT * FROM c WHERE codigo_cargo = 11 AND codigo_ibge IS NOT NULL
        AND trim(situacao_turno) = 'ELEITO')
SELECT codigo_ibge, ano_eleicao, sq_candidato, trim(nome_urna) AS nome_urna,
       upper(trim(sigla_partido)) AS sigla_partido
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge ORDER BY ano_eleicao DESC,
        sq_candidato ASC) AS r FROM e) WHERE r = 1
"""

CAMPAIGN_COST_PER_VOTE_SQL = f"""
WITH c AS ({PREFERRED_CANDIDACIES_SQL}), t AS ({VOTE_TOTALS_SQL}),
v AS (SELECT sq_candidato, sum(votos) AS votos FROM t WHERE turno = 1 GROUP BY sq_candidato)
SELECT c.sq_candidato, c.ano_eleicao, c.codigo_cargo, c.despesa_campanha,
       CAST(coalesce(v.votos, 0) AS BIGINT) AS votos,
       {sql_ratio('c.despesa_campanha', 'coalesce(v.votos, 0)', 'decimal(15,2)')} AS custo_por_voto
FROM c LEFT JOIN v ON c.sq_candidato = v.sq_candidato
"""
