"""People: hashed tax numbers, candidacy loads, person unification, party
histories of candidates and author resolution.

Raw tax numbers (CPF) never leave this module: every output carries the
SHA-256 of the canonical 11-digit form instead, which is itself personal
data and must be protected as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.ids import hash_person_id
from civitas.functions.text import fold_clean, upper_trim
from civitas.plans.current import current_amendment_lines, preferred_candidacies
from civitas.sources.raw import Tables

CANDIDACY_COLUMNS = [
    "sq_candidato", "ano_eleicao", "codigo_cargo", "cpf_hash", "titulo_eleitor", "nome_urna",
    "sigla_partido", "numero_candidato", "codigo_ibge", "codigo_uf", "coligacao",
    "situacao_candidatura", "situacao_turno", "despesa_campanha", "bens_declarados", "fonte"]


def hash_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw tax number with its hash (for auditing the rule)."""
    c = Tables(spark, tables_dir).candidaturas.select("cpf").where(F.col("cpf").isNotNull())
    return c.distinct().select("cpf", hash_person_id(F.col("cpf")).alias("cpf_hash"))


def candidacy_records(candidaturas: DataFrame) -> DataFrame:
    """Preferred row per candidacy with the tax number replaced by its hash."""
    pref = preferred_candidacies(candidaturas)
    return pref.withColumn("cpf_hash", hash_person_id(F.col("cpf"))).drop("cpf")


def load_candidacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidacy fact rows: one per candidacy, tax number hashed, names and
    party abbreviations cleaned."""
    r = candidacy_records(Tables(spark, tables_dir).candidaturas)
    return (r.withColumn("sigla_partido", upper_trim(F.col("sigla_partido")))
            .withColumn("nome_urna", F.trim("nome_urna"))
            .select(*CANDIDACY_COLUMNS))


PERSON_ATTRIBUTES = ["titulo_eleitor", "nome_completo", "nome_urna", "data_nascimento", "genero",
                     "email"]


def unify_people(records: DataFrame) -> DataFrame:
    """One person per hash; each attribute from the most recent record that
    has it (later election first, then higher candidacy id).

    ``max_by`` with a null ordering for records lacking the attribute skips
    them, so all attributes come out of one grouped aggregation.
    """
    prio = F.struct(F.col("ano_eleicao"), F.col("sq_candidato"))
    aggs = [F.max_by(F.col(a), F.when(F.col(a).isNotNull(), prio)).alias(a)
            for a in PERSON_ATTRIBUTES]
    return (records.where(F.col("cpf_hash").isNotNull())
            .groupBy("cpf_hash")
            .agg(*aggs, F.count_distinct("sq_candidato").alias("candidaturas")))


def dedupe_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person dimension rows unified from all candidacy records."""
    return unify_people(candidacy_records(Tables(spark, tables_dir).candidaturas)).select(
        "cpf_hash", *PERSON_ATTRIBUTES, "candidaturas")


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People first seen in the 2022+ batch whose hash is not yet held by the
    dimension (built from elections up to 2020); the first new record wins."""
    r = candidacy_records(Tables(spark, tables_dir).candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "cpf", "ano_eleicao"))
    r = r.where(F.col("cpf_hash").isNotNull())
    # One grouped pass: whether the dimension holds the hash already, and the
    # first batch record (smallest (year, candidacy)) otherwise.
    first_new = F.min(F.when(F.col("ano_eleicao") >= 2022,
                             F.struct("ano_eleicao", "sq_candidato")))
    g = r.groupBy("cpf_hash").agg(F.count_if(F.col("ano_eleicao") <= 2020).alias("__held"),
                                  first_new.alias("__first"))
    return g.where((F.col("__held") == 0) & F.col("__first").isNotNull()).select(
        "cpf_hash", "__first.sq_candidato", "__first.ano_eleicao")


def _records_by_year(spark: SparkSession, tables_dir: str, value_cols: list[str]) -> DataFrame:
    return candidacy_records(Tables(spark, tables_dir).candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "cpf", "ano_eleicao", *value_cols)).where(
        F.col("cpf_hash").isNotNull())


def party_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of party between consecutive elections a person ran in.

    Records are first reduced to one party per (person, year); the window then
    sees at most one row per election year of a person.
    """
    r = _records_by_year(spark, tables_dir, ["sigla_partido"])
    per_year = r.groupBy("cpf_hash", "ano_eleicao").agg(
        F.min_by(upper_trim(F.col("sigla_partido")), F.col("sq_candidato")).alias("partido"))
    w = Window.partitionBy("cpf_hash").orderBy("ano_eleicao")
    seq = (per_year.withColumn("ano_anterior", F.lag("ano_eleicao").over(w))
           .withColumn("partido_anterior", F.lag("partido").over(w)))
    changed = seq.where(F.col("ano_anterior").isNotNull()
                        & ~F.col("partido").eqNullSafe(F.col("partido_anterior")))
    return changed.select("cpf_hash", "ano_anterior", "partido_anterior",
                          F.col("ano_eleicao").alias("ano"), "partido")


def candidate_wealth_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in declared wealth between a person's first and last election
    with a declaration."""
    r = _records_by_year(spark, tables_dir, ["bens_declarados"]).where(
        F.col("bens_declarados").isNotNull())
    per_year = r.groupBy("cpf_hash", "ano_eleicao").agg(F.max("bens_declarados").alias("bens"))
    g = per_year.groupBy("cpf_hash").agg(
        F.count(F.lit(1)).alias("__anos"),
        F.min("ano_eleicao").alias("ano_inicial"), F.min_by("bens", "ano_eleicao").alias("bens_inicial"),
        F.max("ano_eleicao").alias("ano_final"), F.max_by("bens", "ano_eleicao").alias("bens_final"))
    variacao = F.when(F.col("bens_inicial") != 0,
                      F.col("bens_final").cast("double") / F.col("bens_inicial").cast("double") - 1)
    return g.where(F.col("__anos") >= 2).select(
        "cpf_hash", "ano_inicial", "bens_inicial", "ano_final", "bens_final",
        variacao.alias("variacao"))


def validity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party version in force for each candidacy on 1 October of its election.

    Validity is half-open, ``[vigencia_inicio, vigencia_fim)``, a null end being open.
    """
    t = Tables(spark, tables_dir)
    c = preferred_candidacies(t.candidaturas.select(
        "sq_candidato", "fonte", "data_carga", "ano_eleicao", "sigla_partido")).select(
        "sq_candidato", "ano_eleicao", upper_trim(F.col("sigla_partido")).alias("sigla_partido"),
        F.make_date(F.col("ano_eleicao").cast("int"), F.lit(10), F.lit(1)).alias("__probe"))
    p = t.partidos.select(
        upper_trim(F.col("sigla")).alias("__sigla"), "id_partido", "vigencia_inicio", "vigencia_fim")
    cond = ((c["sigla_partido"] == p["__sigla"]) & (p["vigencia_inicio"] <= c["__probe"])
            & (p["vigencia_fim"].isNull() | (p["vigencia_fim"] > c["__probe"])))
    joined = c.join(p, cond, "left")
    return joined.groupBy("sq_candidato", "ano_eleicao", "sigla_partido").agg(
        F.max("id_partido").alias("id_partido"))


def voters_by_name(candidaturas: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per folded name (``__nome``, from full and ballot names): how many
    distinct voter ids carry it (``__n``) and the smallest (``__titulo``).

    A very common name is one group; the count is partially aggregated
    before the shuffle, so its many records travel as one row per task.
    ``wanted`` (column ``__nome``) names the only folded names to return.
    """
    c = candidaturas.select("titulo_eleitor", "nome_completo", "nome_urna")
    names = (c.select(F.explode(F.array(fold_clean(F.col("nome_completo")),
                                        fold_clean(F.col("nome_urna")))).alias("__nome"),
                      "titulo_eleitor")
             .where(F.col("__nome").isNotNull() & F.col("titulo_eleitor").isNotNull()))
    if wanted is not None:
        names = names.join(wanted, "__nome", "left_semi")
    return names.groupBy("__nome").agg(F.count_distinct("titulo_eleitor").alias("__n"),
                                       F.min("titulo_eleitor").alias("__titulo"))


def author_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each amendment line's author to a voter id when the folded name
    identifies exactly one person, else keep the raw author name."""
    t = Tables(spark, tables_dir)
    lines = current_amendment_lines(t.emendas.select(
        "numero_emenda", "localidade_gasto", "data_carga", "nome_autor"))
    return resolve_authors(lines.drop("data_carga"), t.candidaturas)


def resolve_authors(lines: DataFrame, candidaturas: DataFrame) -> DataFrame:
    """Add ``titulo_eleitor`` and ``autor`` to amendment lines with a ``nome_autor``."""
    names = voters_by_name(candidaturas)
    joined = lines.withColumn("__nome", fold_clean(F.col("nome_autor"))).join(
        names, "__nome", "left")
    unique = F.coalesce(F.col("__n") == 1, F.lit(False))
    return joined.select(
        *lines.columns,
        F.when(unique, F.col("__titulo")).alias("titulo_eleitor"),
        F.when(unique, F.col("__nome")).otherwise(F.trim("nome_autor")).alias("autor"))


# ------------------------------------------------------------ reference SQL

from civitas.plans.elections import PREFERRED_CANDIDACIES_SQL

_CPF_HASH = ("CASE WHEN length(regexp_replace(cpf, '[^0-9]', '', 'g')) BETWEEN 1 AND 11 THEN "
             "sha256(lpad(regexp_replace(cpf, '[^0-9]', '', 'g'), 11, '0')) END")

HASH_PERSON_ID_SQL = f"SELECT DISTINCT cpf, {_CPF_HASH} AS cpf_hash FROM candidaturas WHERE cpf IS NOT NULL"

RECORDS_SQL = f"SELECT *, {_CPF_HASH} AS cpf_hash FROM ({PREFERRED_CANDIDACIES_SQL})"

LOAD_CANDIDACIES_SQL = f"""
SELECT sq_candidato, ano_eleicao, codigo_cargo, cpf_hash, titulo_eleitor, trim(nome_urna) AS nome_urna,
       upper(trim(sigla_partido)) AS sigla_partido, numero_candidato, codigo_ibge, codigo_uf,
       coligacao, situacao_candidatura, situacao_turno, despesa_campanha, bens_declarados, fonte
FROM ({RECORDS_SQL})
"""


def _attr(a: str) -> str:
    return f"arg_max({a}, (ano_eleicao, sq_candidato)) FILTER (WHERE {a} IS NOT NULL) AS {a}"


DEDUPE_PEOPLE_SQL = f"""
SELECT cpf_hash, {', '.join(_attr(a) for a in PERSON_ATTRIBUTES)},
       count(DISTINCT sq_candidato) AS candidaturas
FROM ({RECORDS_SQL}) WHERE cpf_hash IS NOT NULL GROUP BY cpf_hash
"""

INSERT_IF_ABSENT_SQL = f"""
WITH r AS (SELECT * FROM ({RECORDS_SQL}) WHERE cpf_hash IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cpf_hash ORDER BY ano_eleicao,
        sq_candidato) AS k FROM r WHERE ano_eleicao >= 2022) WHERE k = 1)
SELECT cpf_hash, sq_candidato, ano_eleicao FROM b
WHERE cpf_hash NOT IN (SELECT cpf_hash FROM r WHERE ano_eleicao <= 2020)
"""

PARTY_SWITCHING_SQL = f"""
WITH r AS (SELECT * FROM ({RECORDS_SQL}) WHERE cpf_hash IS NOT NULL),
y AS (SELECT cpf_hash, ano_eleicao, arg_min_null(upper(trim(sigla_partido)), sq_candidato) AS partido
      FROM r GROUP BY cpf_hash, ano_eleicao),
s AS (SELECT *, lag(ano_eleicao) OVER w AS ano_anterior, lag(partido) OVER w AS partido_anterior
      FROM y WINDOW w AS (PARTITION BY cpf_hash ORDER BY ano_eleicao))
SELECT cpf_hash, ano_anterior, partido_anterior, ano_eleicao AS ano, partido FROM s
WHERE ano_anterior IS NOT NULL AND partido IS DISTINCT FROM partido_anterior
"""

CANDIDATE_WEALTH_GROWTH_SQL = f"""
WITH r AS (SELECT * FROM ({RECORDS_SQL}) WHERE cpf_hash IS NOT NULL AND bens_declarados IS NOT NULL),
y AS (SELECT cpf_hash, ano_eleicao, max(bens_declarados) AS bens FROM r GROUP BY 1, 2),
g AS (SELECT cpf_hash, count(*) AS n, min(ano_eleicao) AS ano_inicial,
             arg_min(bens, ano_eleicao) AS bens_inicial, max(ano_eleicao) AS ano_final,
             arg_max(bens, ano_eleicao) AS bens_final FROM y GROUP BY cpf_hash)
SELECT cpf_hash, ano_inicial, bens_inicial, ano_final, bens_final,
       CASE WHEN bens_inicial <> 0 THEN CAST(bens_final AS DOUBLE) / CAST(bens_inicial AS DOUBLE) - 1
       END AS variacao
FROM g WHERE n >= 2
"""

VALIDITY_JOIN_SQL = f"""
WITH c AS (SELECT sq_candidato, ano_eleicao, upper(trim(sigla_partido)) AS sigla_partido,
                  make_date(ano_eleicao, 10, 1) AS probe FROM ({PREFERRED_CANDIDACIES_SQL}))
SELECT c.sq_candidato, c.ano_eleicao, c.sigla_partido, max(p.id_partido) AS id_partido
FROM c LEFT JOIN partidos p ON upper(trim(p.sigla)) = c.sigla_partido
  AND p.vigencia_inicio <= c.probe AND (p.vigencia_fim IS NULL OR p.vigencia_fim > c.probe)
GROUP BY 1, 2, 3
"""

_FOLD = "strip_accents(lower(trim(regexp_replace({0}, '\\s+', ' ', 'g'))))"

AUTHOR_FALLBACK_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto
             ORDER BY data_carga DESC) AS rn FROM emendas) WHERE rn = 1),
n AS (SELECT nome, count(DISTINCT titulo_eleitor) AS k, min(titulo_eleitor) AS t FROM (
        SELECT {_FOLD.format('nome_completo')} AS nome, titulo_eleitor FROM candidaturas
        UNION ALL SELECT {_FOLD.format('nome_urna')}, titulo_eleitor FROM candidaturas)
      WHERE nome IS NOT NULL AND titulo_eleitor IS NOT NULL GROUP BY nome)
SELECT l.numero_emenda, l.localidade_gasto, l.nome_autor,
       CASE WHEN n.k = 1 THEN n.t END AS titulo_eleitor,
       CASE WHEN n.k = 1 THEN n.nome ELSE trim(l.nome_autor) END AS autor
FROM l LEFT JOIN n ON n.nome = {_FOLD.format('l.nome_autor')}
"""


def run_load_candidacies(spark: SparkSession, tables_dir: str, root: str,
                         run_ts: str | None = None):
    """Write the candidacy fact and upsert the person dimension.

    The fact holds one row per candidacy with the hashed tax number; the
    person dimension holds one row per non-null hash, unified from all
    candidacy records, merged by hash (``created_at`` kept, ``updated_at``
    the run time).  No raw tax number is written anywhere.  Returns the two
    load results (fact, people).
    """
    from civitas.warehouse.loader import run_load

    t = Tables(spark, tables_dir)
    ts = F.lit(run_ts).cast("timestamp_ntz") if run_ts else None
    fact = run_load(spark, root=root, table="fato_candidatura", source="E01", raw=t.candidaturas,
                    accepted=load_candidacies(spark, tables_dir), rejected=None,
                    keys=["sq_candidato"], partition_by=["ano_eleicao"])
    people_result = run_load(spark, root=root, table="dim_parlamentar", source="E01",
                             raw=t.candidaturas, accepted=dedupe_people(spark, tables_dir),
                             rejected=None, keys=["cpf_hash"], run_ts=ts, stamp=True)
    return fact, people_result
