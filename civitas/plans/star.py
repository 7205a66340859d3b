"""Building the declared star schema from all raw tables in one run.

Dimensions come first.  Every row gets an id that stays the same on later runs,
references to the dimensions, and the declared defaults and types.  Rows that
break a declared length or name an unknown municipality are kept aside with
their reasons.  All tables are published together at the end.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import fold_clean, upper_trim
from civitas.operators.latest import latest_rows
from civitas.operators.merge import number_places, place_rows
from civitas.operators.quality import QualityError
from civitas.plans import loads
from civitas.plans.history import terms_of_office
from civitas.plans.memberships import load_party_memberships, person_entity_resolution
from civitas.plans.people import CANDIDACY_COLUMNS, PERSON_ATTRIBUTES, candidacy_records, voters_by_name
from civitas.session import work_dir
from civitas.sources.raw import Tables
from civitas.warehouse.audit import PARTIAL, SUCCESS, audit_frame, audit_row, log_failure, read_audit
from civitas.warehouse.conform import apply_defaults, conform_types, enforce_constraints
from civitas.warehouse.dimensions import seed_frames
from civitas.warehouse.rules import run_warehouse_suite
from civitas.warehouse.schema import TABLES, empty_table
from civitas.warehouse.snapshots import new_run_id, publish, read_published, write_snapshot

#: Reported tables: source code for the audit log, and the column to total.
REPORT = {
    "dim_municipio": ("G03", None), "dim_partido": ("E01", None), "dim_parlamentar": ("E01", None),
    "fato_candidatura": ("E01", "despesa_campanha"), "hist_filiacao_partidaria": ("E01", None),
    "fato_votacao": ("E01", "votos"), "hist_mandato": ("E01", None), "fato_emenda": ("P04", "valor_pago"),
    "fato_obra_pac": ("I01", "valor_total"), "fato_financas": ("F01", "receita_total"),
    "fato_demografia": ("G02", "populacao_total"), "fato_emprego": ("G02", "admissoes"),
    "fato_gestao_municipal": ("G01", "total_servidores"), "fato_seguranca": ("G01", "homicidios"),
    "fato_saude": ("G01", "nascidos_vivos"), "fato_meio_ambiente": ("G01", "area_protegida_km2")}


def party_at(sigla: Column, day: Column, versions: Column) -> Column:
    """The id of the party version in force on a day, else the latest version."""
    valid = F.filter(versions, lambda v: (v["inicio"] <= day) & (v["fim"].isNull() | (v["fim"] > day)))
    return F.when(sigla.isNotNull(), F.coalesce(F.array_max(F.transform(valid, lambda v: v["id"])), F.array_max(versions)["id"]))


class StarBuild:
    """One run: writes tables under ``root`` and publishes them together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run_id = spark, root, new_run_id()
        self.scratch = work_dir(spark, "star_build")
        self.paths: dict[str, str] = {}
        self.stats: list[tuple] = []
        self.municipalities: DataFrame | None = None

    def add(self, table: str, rows: DataFrame, key: list[str] | None = None) -> DataFrame:
        """Write a table and return its accepted rows with all columns of ``rows``.

        ``key`` names the columns that identify a row; the id follows from them.
        """
        started = time.time()
        id_column, previous = TABLES[table].primary_key[0], None
        if key:
            previous = read_published(self.spark, self.root, f"{table}_ids")
            rows = place_rows(rows, key, previous).withColumn(id_column, F.lit(0))  # the id follows once rows are written
        parents = {} if self.municipalities is None else {"dim_municipio": self.municipalities}
        tagged = enforce_constraints(conform_types(apply_defaults(rows, table), table), table, parents, keys=[])
        tagged.write.parquet(f"{self.scratch}/{table}")
        tagged = self.spark.read.parquet(f"{self.scratch}/{table}")
        if key:
            tagged, ids = number_places(self.spark, tagged, id_column, previous)
            self.paths[f"{table}_ids"] = write_snapshot(ids, self.root, f"{table}_ids", self.run_id)
        accepted, rejected = tagged.where(F.size("motivos") == 0), tagged.where(F.size("motivos") > 0)
        self.paths[table] = write_snapshot(accepted.select(*TABLES[table].column_names), self.root, table, self.run_id)
        self.paths[f"{table}_rejeitados"] = write_snapshot(rejected, self.root, f"{table}_rejeitados", self.run_id)
        if table in REPORT:
            column = REPORT[table][1]
            total = F.sum(F.when(F.size("motivos") == 0, F.col(column).cast("decimal(28,3)"))) if column else F.lit(None)
            n, refused, value = tagged.agg(F.count_if(F.size("motivos") == 0), F.count_if(F.size("motivos") > 0),
                                           total.cast("decimal(38,3)")).first()
            self.stats.append((table, n, value, refused, started))
        return accepted.drop("motivos")

    def finish(self) -> DataFrame:
        """Publish everything with one audit row per table, and report the totals."""
        rows = [audit_row(source=REPORT[table][0], table=table, status=PARTIAL if refused else SUCCESS, raw=n + refused,
                          inserted=n, updated=0, rejected=refused, started=started)
                for table, n, _, refused, started in self.stats]
        rows = [(row[0] + number, *row[1:]) for number, row in enumerate(rows)]  # ids of one moment differ
        publish(self.spark, self.root, self.paths, self.run_id, audit=audit_frame(self.spark, *rows))
        return self.spark.createDataFrame([s[:3] for s in self.stats], "tabela string, linhas bigint, total decimal(38,3)")


def run_build_warehouse(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Build the star schema under ``root``; returns rows and control total per table.

    Running it again on the same input gives the same tables and ids.  A build
    that breaks off publishes nothing and logs the failure.
    """
    started = time.time()
    try:
        return _build(spark, tables_dir, root)
    except Exception as error:
        log_failure(spark, root, source="G03", table="warehouse", started=started, error=error)
        raise


def _build(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    t, build = Tables(spark, tables_dir), StarBuild(spark, root)
    seeds = {name: build.add(name, rows) for name, rows in seed_frames(spark).items()}
    build.municipalities = build.add("dim_municipio", loads.load_municipalities(spark, tables_dir))
    parties = build.add("dim_partido", loads.load_parties(spark, tables_dir))
    versions = parties.groupBy(upper_trim(F.col("sigla")).alias("sigla_partido")).agg(F.collect_list(F.struct(
        F.col("vigencia_inicio").alias("inicio"), F.col("id_partido").alias("id"), F.col("vigencia_fim").alias("fim"))).alias("versoes"))
    offices = seeds["dim_cargo"].select("id_cargo", F.col("codigo_tse").alias("codigo_cargo"))
    sources = seeds["dim_fonte"].select("id_fonte", F.col("codigo").alias("fonte"))

    person_entity_resolution(spark, tables_dir).write.parquet(f"{build.scratch}/people")
    voters = spark.read.parquet(f"{build.scratch}/people")
    people = voters.select(F.col("titulo_eleitor").alias("titulo"), "pessoa")
    # Three tables are made from these records, so they are written once.
    (candidacy_records(t.candidaturas).withColumn("titulo", F.trim("titulo_eleitor")).join(people, "titulo", "left")
     .write.parquet(f"{build.scratch}/records"))
    records = spark.read.parquet(f"{build.scratch}/records")
    recent = F.struct("ano_eleicao", "sq_candidato")
    attributes = [*PERSON_ATTRIBUTES, "cpf_hash", "raca_cor", "grau_instrucao"]
    members = build.add("dim_parlamentar", records.where("pessoa IS NOT NULL").groupBy("pessoa").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), recent)).alias(a) for a in attributes]), ["pessoa"])
    members = members.select("pessoa", "id_parlamentar")

    elections = build.add("dim_eleicao", records.select(F.col("ano_eleicao").alias("ano"), F.col("tipo_eleicao").alias("tipo"))
                          .distinct(), ["ano", "tipo"]).select("id_eleicao", F.col("ano").alias("ano_eleicao"),
                                                               F.col("tipo").alias("tipo_eleicao"))
    vote_day = F.make_date(F.col("ano_eleicao").cast("int"), F.lit(10), F.lit(1))
    candidacies = build.add("fato_candidatura", records.withColumn("sigla_partido", upper_trim(F.col("sigla_partido")))
                            .withColumn("nome_urna", F.trim("nome_urna")).join(members, "pessoa").join(versions, "sigla_partido")
                            .join(offices, "codigo_cargo").join(elections, ["ano_eleicao", "tipo_eleicao"])
                            .join(sources, "fonte", "left")
                            .withColumn("id_partido", party_at(F.col("sigla_partido"), vote_day, F.col("versoes"))).drop("versoes"),
                            ["sq_candidato"])
    runs = candidacies.select("sq_candidato", "id_eleicao", "id_cargo", "id_parlamentar", "id_partido")
    build.add("fato_votacao", loads.load_votes(spark, tables_dir).join(runs, "sq_candidato"),
              ["sq_candidato", "turno", "codigo_ibge", "zona_eleitoral"])
    build.add("hist_mandato", terms_of_office(candidacies.select(*CANDIDACY_COLUMNS), voters).join(runs, "sq_candidato"), ["sq_candidato"])
    history = load_party_memberships(spark, tables_dir).withColumn("titulo", F.trim("titulo_eleitor"))
    build.add("hist_filiacao_partidaria", history.join(people, "titulo").join(members, "pessoa").join(versions, "sigla_partido")
              .withColumn("id_partido", party_at(F.col("sigla_partido"), F.col("data_filiacao"), F.col("versoes"))).drop("versoes"),
              ["titulo_eleitor", "sigla_partido", "data_filiacao"])

    functions = t.emendas.where("codigo_funcao IS NOT NULL").groupBy("codigo_funcao").agg(F.min("nome_funcao").alias("nome_funcao"))
    build.add("dim_funcao_orcamentaria", functions)
    named = t.emendas.select("nome_autor").distinct().select(fold_clean(F.col("nome_autor")).alias("__nome"))
    authors = (voters_by_name(t.candidaturas, named).where("__n = 1").select("__nome", F.trim("__titulo").alias("titulo"))
               .join(people, "titulo").join(members, "pessoa").select("__nome", "id_parlamentar"))
    lines = loads.load_amendments(spark, tables_dir).withColumn("__nome", fold_clean(F.col("nome_autor")))
    build.add("fato_emenda", lines.join(authors, "__nome", "left").drop("__nome"), ["numero_emenda", "localidade_gasto"])
    build.add("fato_obra_pac", loads.load_public_works(spark, tables_dir), ["id_obra_externo"])
    build.add("fato_financas", loads.load_finances(spark, tables_dir), ["codigo_ibge", "ano"])
    build.add("fato_demografia", loads.load_demography(spark, tables_dir), ["codigo_ibge", "ano_referencia", "fonte_dado"])
    build.add("fato_emprego", loads.load_employment(spark, tables_dir), ["codigo_ibge", "ano", "mes", "fonte_dado"])
    build.add("fato_gestao_municipal", loads.load_municipal_management(spark, tables_dir), ["codigo_ibge", "ano"])
    for table, raw, key in (("fato_seguranca", t.seguranca, ["codigo_ibge", "ano", "mes"]),
                            ("fato_saude", t.saude, ["codigo_ibge", "ano"]), ("fato_meio_ambiente", t.ambiente, ["codigo_ibge", "ano"])):
        build.add(table, latest_rows(raw, key, [F.col("data_carga").desc()]), key)
    return build.finish()


def check_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The result of all declared tests on the tables published under ``root``."""
    tables = {name: read_published(spark, root, name) for name in TABLES if name != "controle_carga"}
    tables = {name: empty_table(spark, name) if df is None else df for name, df in tables.items()}
    codes = tables["dim_fonte"].select("id_fonte", F.col("codigo").alias("codigo_fonte"))
    tables["controle_carga"] = read_audit(spark, root).join(F.broadcast(codes), "codigo_fonte", "left")
    return run_warehouse_suite(spark, tables)


def run_warehouse_quality(spark: SparkSession, root: str, report_dir: str) -> DataFrame:
    """Write the report of :func:`check_warehouse`, then fail on broken error tests."""
    check_warehouse(spark, root).write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    if broken := report.where("status = 'error'").count():
        raise QualityError(f"{broken} test(s) of the warehouse fail")
    return report


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and control totals of the star schema built from the raw tables."""
    return run_build_warehouse(spark, tables_dir, work_dir(spark, "warehouse"))


def warehouse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared tests on the star schema built from the raw tables."""
    root = work_dir(spark, "warehouse")
    run_build_warehouse(spark, tables_dir, root)
    return check_warehouse(spark, root)
