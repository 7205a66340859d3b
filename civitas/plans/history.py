"""Histories across years: rates, party swings, terms of office, the money and
votes of politicians, and a timeline per municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.text import fold_clean, upper_trim
from civitas.operators.latest import latest_rows
from civitas.plans import indicators
from civitas.plans.amendments import latest_as_of
from civitas.plans.current import current_amendment_lines, current_demography, current_finances, preferred_candidacies
from civitas.plans.elections import VOTE_TOTALS_SQL, VOTE_SHARE_SQL, vote_share, vote_totals
from civitas.plans.loads import load_public_works
from civitas.plans.marts import amendments_by_municipality
from civitas.plans.memberships import person_entity_resolution
from civitas.plans.people import AUTHOR_FALLBACK_SQL, LOAD_CANDIDACIES_SQL, load_candidacies, voters_by_name
from civitas.sources.raw import Tables

GOVERNOR, SENATOR, MAYOR, COUNCILLOR = 3, 5, 11, 13
DEPUTIES = (6, 7, 8)


def population_at(rows: DataFrame, year: str, demografia: DataFrame) -> DataFrame:
    """Attach ``populacao_total`` of the latest year not after ``year``; of several
    figures for one year the last loaded counts, then the first source."""
    known = current_demography(demografia.select(
        "codigo_ibge", "ano_referencia", "fonte_dado", "populacao_total", "data_carga")).where("populacao_total IS NOT NULL")
    per_year = latest_rows(known, ["codigo_ibge", "ano_referencia"],
                           [F.col("data_carga").desc(), F.col("fonte_dado").asc_nulls_last()])
    return latest_as_of(rows, "codigo_ibge", year, per_year, "ano_referencia", ["populacao_total"]).drop("__ano_referencia")


def incidence_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homicides per 100,000 inhabitants, infant deaths per 1,000 births and the
    protected share of the area, per municipality and year.

    Crimes reported by month are summed unless the year has an annual row.  The
    last loaded row of a period counts, and the population is the latest known.
    """
    t = Tables(spark, tables_dir)
    newest = [F.col("data_carga").desc()]
    crimes = indicators.annualize(latest_rows(t.seguranca, ["codigo_ibge", "ano", "mes"], newest), ["codigo_ibge", "ano"],
                                  "mes", ["homicidios"], [], {"homicidios": "bigint"}).drop("meses")
    births = latest_rows(t.saude, ["codigo_ibge", "ano"], newest).select(
        "codigo_ibge", "ano", "obitos_infantis", "nascidos_vivos")
    land = latest_rows(t.ambiente, ["codigo_ibge", "ano"], newest).select("codigo_ibge", "ano", "area_protegida_km2")
    counts = ["homicidios", "obitos_infantis", "nascidos_vivos", "area_protegida_km2"]
    events = (crimes.unionByName(births, True).unionByName(land, True).groupBy("codigo_ibge", "ano")
              .agg(*[F.max(c).alias(c) for c in counts]).join(t.municipios.select("codigo_ibge"), "codigo_ibge", "left_semi"))
    population = population_at(events.select("codigo_ibge", "ano"), "ano", t.demografia)
    rates = indicators.incidence_rates(events, population, t.municipios)
    return rates.withColumns({c: F.col(c).try_cast("decimal(6,2)") for c in ("taxa_homicidios_100k", "mortalidade_infantil")})


def party_vote_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round vote share of each party per municipality, office and election,
    and its change since the previous election there."""
    race = ["codigo_ibge", "codigo_cargo", "ano_eleicao"]
    party = load_candidacies(spark, tables_dir).select("sq_candidato", "sigla_partido")
    votes = (vote_totals(spark, tables_dir).where("turno = 1").join(party, "sq_candidato", "left")
             .groupBy(*race, "sigla_partido").agg(F.sum("votos").alias("votos")))
    order = Window.partitionBy("codigo_ibge", "codigo_cargo").orderBy("ano_eleicao")
    races = (votes.groupBy(*race).agg(F.sum("votos").alias("todos"))
             .withColumn("ano_anterior", F.lag("ano_eleicao").over(order)).withColumn("antes", F.lag("todos").over(order)))
    shares = votes.join(races, race).withColumn(
        "participacao", F.when(F.col("todos") != 0, F.col("votos").cast("double") / F.col("todos")))
    shares = shares.withColumn("sigla", F.coalesce(F.concat(F.lit("="), "sigla_partido"), F.lit("")))  # blank is not missing
    earlier = shares.select("codigo_ibge", "codigo_cargo", F.col("ano_eleicao").alias("ano_anterior"),
                            "sigla", F.col("participacao").alias("anterior"))
    joined = shares.join(earlier, ["codigo_ibge", "codigo_cargo", "ano_anterior", "sigla"], "left")
    swing = F.when(F.col("antes") != 0, F.col("participacao") - F.coalesce("anterior", F.lit(0.0)))
    return joined.select(*race, "sigla_partido", "votos", "participacao", "ano_anterior", swing.alias("variacao"))


def amendment_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that a politician's amendments paid to each municipality in the four
    budget years up to an election, beside their first-round votes there."""
    t = Tables(spark, tables_dir)
    names = voters_by_name(t.candidaturas).where("__n = 1").select("__nome", F.col("__titulo").alias("titulo_eleitor"))
    lines = (current_amendment_lines(t.emendas).where("codigo_ibge IS NOT NULL")
             .withColumn("__nome", fold_clean(F.col("nome_autor"))).join(names, "__nome")
             .select("titulo_eleitor", "codigo_ibge", "ano_loa", "valor_pago"))
    runs = (preferred_candidacies(t.candidaturas.select("sq_candidato", "fonte", "data_carga", "codigo_cargo",
                                                        "titulo_eleitor", "ano_eleicao"))
            .where(F.col("codigo_cargo").isin(GOVERNOR, SENATOR, *DEPUTIES))
            .join(lines.select("titulo_eleitor"), "titulo_eleitor", "left_semi")
            .select("sq_candidato", "titulo_eleitor", "ano_eleicao"))
    money = (lines.join(runs, "titulo_eleitor").where("ano_loa BETWEEN ano_eleicao - 3 AND ano_eleicao")
             .groupBy("sq_candidato", "codigo_ibge").agg(F.sum(F.coalesce("valor_pago", F.lit(0))).alias("pago")))
    votes = vote_share(spark, tables_dir).where("turno = 1").select("sq_candidato", "codigo_ibge", "votos", "participacao")
    both = (money.unionByName(votes.join(runs, "sq_candidato", "left_semi"), True).groupBy("sq_candidato", "codigo_ibge")
            .agg(*[F.max(c).alias(c) for c in ("pago", "votos", "participacao")]))
    return both.join(runs, "sq_candidato").select(
        "sq_candidato", "codigo_ibge", "titulo_eleitor", "ano_eleicao",
        F.coalesce("pago", F.lit(0)).cast("decimal(25,2)").alias("total_pago"), F.col("votos").cast("bigint"), "participacao")


def load_mandates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of office of all candidates."""
    return terms_of_office(load_candidacies(spark, tables_dir), person_entity_resolution(spark, tables_dir))


def terms_of_office(candidacies: DataFrame, people: DataFrame) -> DataFrame:
    """Terms of office that follow from elected candidacies.

    Governors, mayors and councillors start on 1 January after the election, the
    others on 1 February; senators serve eight years, all others four.
    """
    offices = [GOVERNOR, SENATOR, *DEPUTIES, MAYOR, COUNCILLOR]
    elected = candidacies.where(
        F.col("codigo_cargo").isin(offices) & F.upper(F.trim("situacao_turno")).startswith("ELEITO"))
    people = people.select(F.col("titulo_eleitor").alias("titulo"), "pessoa")
    month = F.when(F.col("codigo_cargo").isin(GOVERNOR, MAYOR, COUNCILLOR), 1).otherwise(2)
    years = F.when(F.col("codigo_cargo") == SENATOR, 9).otherwise(5)
    day = lambda after: F.make_date(F.col("ano_eleicao").cast("int") + after, month, F.lit(1))
    return elected.join(people, F.trim("titulo_eleitor") == F.col("titulo"), "left").select(
        "sq_candidato", "pessoa", "codigo_cargo", "ano_eleicao", "codigo_ibge", "codigo_uf", "sigla_partido",
        day(F.lit(1)).alias("inicio_mandato"), day(years).alias("fim_mandato"), F.lit("Exercício").alias("situacao"))


def run_load_mandates(spark: SparkSession, tables_dir: str, root: str):
    """Replace ``hist_mandato`` by the terms that follow from all candidacies.

    A term goes when its candidacy is restated as not elected.
    """
    from civitas.warehouse.loader import run_load

    return run_load(spark, root=root, table="hist_mandato", source="E01", raw=Tables(spark, tables_dir).candidaturas,
                    accepted=load_mandates(spark, tables_dir), rejected=None, keys=["sq_candidato"], replace_all=True)


def municipality_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per municipality and year for which any source has a row.

    Each source adds its own columns for its own year.  Only the population is
    carried forward from earlier years.
    """
    t = Tables(spark, tables_dir)
    works = load_public_works(spark, tables_dir).where("data_inicio IS NOT NULL")
    sources = [
        current_finances(t.financas).select("codigo_ibge", "ano", "receita_total", "despesa_total"),
        amendments_by_municipality(spark, tables_dir).select("codigo_ibge", F.col("ano_loa").alias("ano"),
                                                             F.col("total_pago").cast("decimal(25,2)").alias("total_pago")),
        works.groupBy("codigo_ibge", F.year("data_inicio").cast("smallint").alias("ano")).agg(
            F.sum("valor_total").cast("decimal(25,2)").alias("valor_obras")),
        indicators.employment_indicators(spark, tables_dir),
        latest_rows(t.gestao, ["codigo_ibge", "ano"], [F.col("data_carga").desc()]).select(
            "codigo_ibge", "ano", upper_trim(F.col("partido_prefeito")).alias("partido_prefeito")),
        incidence_rates(spark, tables_dir),
    ]
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source, True)
    keys = ["codigo_ibge", "ano"]
    years = (rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in keys])
             .join(t.municipios.select("codigo_ibge"), "codigo_ibge", "left_semi"))
    return population_at(years, "ano", t.demografia).select(
        *keys, F.col("populacao_total").alias("populacao"), "receita_total", "despesa_total", "total_pago", "valor_obras",
        "saldo_emprego", "salario_medio", "partido_prefeito", "taxa_homicidios_100k", "mortalidade_infantil",
        "pct_area_protegida")


# ------------------------------------------------------------ reference SQL

PARTY_VOTE_SWING_SQL = f"""
WITH v AS (SELECT v.codigo_ibge, v.codigo_cargo, v.ano_eleicao, c.sigla_partido, sum(v.votos) AS votos
           FROM ({VOTE_TOTALS_SQL}) v LEFT JOIN ({LOAD_CANDIDACIES_SQL}) c USING (sq_candidato)
           WHERE v.turno = 1 GROUP BY ALL),
r AS (SELECT codigo_ibge, codigo_cargo, ano_eleicao, sum(votos) AS todos FROM v GROUP BY ALL),
s AS (SELECT v.*, todos, CASE WHEN todos <> 0 THEN votos::DOUBLE / todos END AS participacao,
        (SELECT max(p.ano_eleicao) FROM r p WHERE p.codigo_ibge = r.codigo_ibge AND p.codigo_cargo = r.codigo_cargo
           AND p.ano_eleicao < r.ano_eleicao) AS ano_anterior
      FROM v JOIN r USING (codigo_ibge, codigo_cargo, ano_eleicao))
SELECT s.codigo_ibge, s.codigo_cargo, s.ano_eleicao, s.sigla_partido, s.votos::BIGINT AS votos, s.participacao, s.ano_anterior,
       CASE WHEN o.todos <> 0 THEN s.participacao - coalesce(p.participacao, 0) END AS variacao
FROM s LEFT JOIN r o ON o.codigo_ibge = s.codigo_ibge AND o.codigo_cargo = s.codigo_cargo AND o.ano_eleicao = s.ano_anterior
LEFT JOIN s p ON p.codigo_ibge = s.codigo_ibge AND p.codigo_cargo = s.codigo_cargo AND p.ano_eleicao = s.ano_anterior
  AND p.sigla_partido IS NOT DISTINCT FROM s.sigla_partido
"""

AMENDMENT_VOTES_SQL = f"""
WITH l AS (SELECT f.titulo_eleitor, e.codigo_ibge, e.ano_loa, e.valor_pago
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto ORDER BY data_carga DESC) AS k
        FROM emendas) WHERE k = 1) e JOIN ({AUTHOR_FALLBACK_SQL}) f USING (numero_emenda, localidade_gasto)
  WHERE e.codigo_ibge IS NOT NULL AND f.titulo_eleitor IS NOT NULL),
c AS (SELECT * FROM ({LOAD_CANDIDACIES_SQL}) WHERE codigo_cargo IN (3, 5, 6, 7, 8)
      AND titulo_eleitor IN (SELECT titulo_eleitor FROM l)),
m AS (SELECT sq_candidato, l.codigo_ibge, sum(coalesce(valor_pago, 0)) AS pago FROM c JOIN l USING (titulo_eleitor)
      WHERE ano_loa BETWEEN ano_eleicao - 3 AND ano_eleicao GROUP BY ALL),
v AS (SELECT s.* FROM ({VOTE_SHARE_SQL}) s WHERE turno = 1 AND sq_candidato IN (SELECT sq_candidato FROM c))
SELECT sq_candidato, x.codigo_ibge, titulo_eleitor, c.ano_eleicao, coalesce(pago, 0) AS total_pago, votos, participacao
FROM (SELECT coalesce(m.sq_candidato, v.sq_candidato) AS sq_candidato, coalesce(m.codigo_ibge, v.codigo_ibge) AS codigo_ibge,
        pago, votos, participacao FROM m FULL JOIN v ON m.sq_candidato = v.sq_candidato AND m.codigo_ibge = v.codigo_ibge) x
JOIN c USING (sq_candidato)
"""
