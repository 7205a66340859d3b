"""Political alignment of amendment money.

For each budget year and party: how much of the paid amendment value whose
author belongs to the party went to municipalities whose mayor (in the
administration survey of that year) belongs to the same party.

* An amendment's author is resolved to a voter id when the folded author
  name identifies exactly one candidate (as in ``author_fallback``).
* The author's party on 1 July of the budget year comes from the
  membership spells built from the membership lists; when the author has no
  spell in force, the party of their latest candidacy up to that year is
  used.
* The mayor's party is the survey's ``partido_prefeito`` of the same
  municipality and year, trimmed and upper-cased.

Everything is an equi-join on a key (folded name, voter id, municipality and
year) followed by one grouped aggregation; the spell lookup adds a date
condition on top of the voter-id equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import fold_clean, upper_trim
from civitas.operators.latest import latest_rows
from civitas.plans.current import AMENDMENT_LINE_KEY, current_amendment_lines
from civitas.plans.memberships import membership_spells
from civitas.plans.people import voters_by_name
from civitas.sources.raw import Tables


def _unique_people_by_name(candidaturas: DataFrame) -> DataFrame:
    """Folded names that identify exactly one voter id."""
    return (voters_by_name(candidaturas).where(F.col("__n") == 1)
            .select("__nome", F.col("__titulo").alias("titulo_eleitor")))


def mayor_alignment_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of amendment money (paid) reaching municipalities governed by
    the author's party, per budget year and party."""
    t = Tables(spark, tables_dir)
    return build_alignment(t.emendas, t.candidaturas, t.filiacoes, t.gestao)


def build_alignment(emendas: DataFrame, candidaturas: DataFrame, filiacoes: DataFrame,
                    gestao: DataFrame) -> DataFrame:
    lines = current_amendment_lines(emendas.select(
        *AMENDMENT_LINE_KEY, "data_carga", "ano_loa", "nome_autor", "codigo_ibge", "valor_pago"))
    lines = lines.where(F.col("codigo_ibge").isNotNull()).withColumn(
        "__nome", fold_clean(F.col("nome_autor")))
    authored = lines.join(_unique_people_by_name(candidaturas), "__nome", "inner").withColumn(
        "__probe", F.make_date(F.col("ano_loa").cast("int"), F.lit(7), F.lit(1)))

    spells = membership_spells(filiacoes).select(
        "titulo_eleitor", F.col("sigla_partido").alias("__spell_party"), "inicio", "fim")
    cond = ((authored["titulo_eleitor"] == spells["titulo_eleitor"])
            & (spells["inicio"] <= authored["__probe"])
            & (spells["fim"].isNull() | (spells["fim"] > authored["__probe"])))
    with_spell = authored.join(spells, cond, "left").drop(spells["titulo_eleitor"])
    # At most one spell is in force on a date; keep one row per line anyway.
    with_spell = latest_rows(with_spell, AMENDMENT_LINE_KEY, [F.col("inicio").desc_nulls_last()])

    # One party per person and election year (the highest candidacy id).
    # Each line then meets at most one row per election year of its author
    # (a small, bounded fan-out that adaptive execution can split when an
    # author has very many lines), and the latest year up to the budget year
    # wins.
    cands = latest_rows(candidaturas.select(
        "titulo_eleitor", "ano_eleicao", "sq_candidato",
        upper_trim(F.col("sigla_partido")).alias("__cand_party")),
        ["titulo_eleitor", "ano_eleicao"], [F.col("sq_candidato").desc()]).drop("sq_candidato")
    usable = F.coalesce(F.col("ano_eleicao") <= F.col("ano_loa"), F.lit(False))
    by_year = (with_spell.join(cands, "titulo_eleitor", "left")
               .withColumn("__cand_party", F.when(usable, F.col("__cand_party")))
               .withColumn("__usable", usable))
    best = latest_rows(by_year, AMENDMENT_LINE_KEY, [F.col("__usable").desc(),
                                                     F.col("ano_eleicao").desc_nulls_last()])
    party = F.coalesce(F.col("__spell_party"), F.col("__cand_party"))
    resolved = best.withColumn("partido", party).where(F.col("partido").isNotNull())

    mayors = gestao.select("codigo_ibge", F.col("ano").alias("ano_loa"),
                             upper_trim(F.col("partido_prefeito")).alias("partido_prefeito"))
    joined = resolved.join(mayors, ["codigo_ibge", "ano_loa"], "left")
    aligned = F.coalesce(F.col("partido_prefeito") == F.col("partido"), F.lit(False))
    g = joined.groupBy("ano_loa", "partido").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(aligned).alias("linhas_alinhadas"),
        F.count_if(F.col("partido_prefeito").isNull()).alias("linhas_sem_prefeito"),
        F.sum("valor_pago").alias("total_pago"),
        F.sum(F.when(aligned, F.col("valor_pago"))).alias("__alinhado"))
    pago_alinhado = F.coalesce("__alinhado", F.lit(0)).cast("decimal(25,2)")
    share = F.when(F.col("total_pago") != 0,
                   pago_alinhado.cast("double") / F.col("total_pago").cast("double"))
    return g.select("ano_loa", "partido", "linhas", "linhas_alinhadas", "linhas_sem_prefeito",
                    "total_pago", pago_alinhado.alias("pago_alinhado"),
                    share.alias("participacao_alinhada"))
