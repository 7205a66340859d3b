"""Incremental upkeep of the amendment lines and their summary.

New extracts restate some lines.  The work of a run follows the number of these
lines and not the size of the tables:

1. The current lines are stored in buckets by line.  Only buckets that hold
   lines of the batch are read, merged and written.
2. *Shares* say what the lines of one municipality, year, type and author add up
   to.  The new lines of the touched buckets minus the old ones give the change
   of each share.  Lines that stay the same cancel out.  Counts of different
   authors and types cannot be kept by adding, but they follow from the shares
   that are left.
3. The summary is worked out again for the buckets of municipalities and years
   whose shares changed.

Lines, shares and summary are published together.  A late row that is older than
the current one of its line changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans.amendments import UPSERT_CUTOFF
from civitas.plans.current import AMENDMENT_LINE_KEY, current_amendment_lines
from civitas.plans.marts import AMENDMENTS_BY_MUNICIPALITY_SQL, INDIVIDUAL_AMENDMENT_TYPES
from civitas.session import work_dir
from civitas.sources.raw import Tables
from civitas.warehouse.snapshots import BucketedTable, new_run_id, publish, snapshot_path

GROUP = ["codigo_ibge", "ano_loa"]
SHARE = [*GROUP, "tipo_emenda", "codigo_autor"]
MONEY = ["valor_empenhado", "valor_pago"]
MEASURES = ["total_emendas", "total_empenhado", "total_pago", "total_parlamentares", "tipos_emenda"]
LINE_COLUMNS = ["numero_emenda", "localidade_gasto", "ano_loa", "tipo_emenda", "codigo_autor", "codigo_ibge",
                "codigo_uf", "valor_empenhado", "valor_pago", "situacao", "data_carga"]


def add_up_shares(*signed: tuple[int, DataFrame]) -> DataFrame:
    """What amendment lines add up to per share, each DataFrame counting with its sign.

    Sums go with the number of values in them, since a sum of nulls only is null.
    Shares in which nothing is left drop out.
    """
    stacked = None
    for sign, lines in signed:
        values = [F.lit(sign).alias("linhas")]
        for c in MONEY:
            values += [F.when(F.col(c).isNull(), 0).otherwise(sign).alias(f"n_{c}"),
                       (F.coalesce(F.col(c), F.lit(0)) * sign).cast("decimal(25,2)").alias(c)]
        part = lines.where("codigo_ibge IS NOT NULL").select(*SHARE, *values)
        stacked = part if stacked is None else stacked.unionByName(part)
    return merge_shares(stacked)


def merge_shares(shares: DataFrame) -> DataFrame:
    numbers = ["linhas", *[f"n_{c}" for c in MONEY], *MONEY]
    sums = [F.sum(n).cast("decimal(25,2)" if n in MONEY else "long").alias(n) for n in numbers]
    return shares.groupBy(*SHARE).agg(*sums).where(" OR ".join(f"{n} <> 0" for n in numbers))


def summarize_shares(shares: DataFrame, municipios: DataFrame) -> DataFrame:
    """The amendment summary of known municipalities, as the lines themselves would give it."""
    individual = F.lower(F.trim(F.col("tipo_emenda"))).isin(INDIVIDUAL_AMENDMENT_TYPES)
    paid = [F.when(F.sum(f"n_{c}") > 0, F.sum(c)).cast("decimal(25,2)").alias(c.replace("valor", "total")) for c in MONEY]
    return (shares.join(municipios.select("codigo_ibge"), "codigo_ibge", "left_semi").groupBy(*GROUP)
            .agg(F.sum("linhas").alias("total_emendas"), *paid,
                 F.count_distinct(F.when(individual, F.col("codigo_autor"))).alias("total_parlamentares"),
                 F.count_distinct("tipo_emenda").alias("tipos_emenda")))


class AmendmentUpkeep:
    """Amendment lines and summary under ``root``, brought up to date batch by batch.

    ``municipios`` must stay the same between runs; after a change of the
    municipalities build the tables anew.
    """

    def __init__(self, spark: SparkSession, root: str, municipios: DataFrame, buckets: int | None = None):
        self.spark, self.root = spark, root
        self.municipios = municipios.select("codigo_ibge")
        self.lines = BucketedTable(spark, root, "linhas_emenda", AMENDMENT_LINE_KEY, buckets)
        self.shares = BucketedTable(spark, root, "parcelas_emenda", GROUP, buckets)
        self.totals = BucketedTable(spark, root, "amendments_by_municipality", GROUP, beside=self.shares)

    def apply(self, extracts: DataFrame, run_id: str | None = None) -> DataFrame:
        """Merge extracts, publish the new state, and return the summaries that differ.

        The result has ``codigo_ibge``, ``ano_loa``, ``acao`` (insert, update or
        delete) and every measure before (``_antes``) and after (``_depois``).
        """
        run_id = run_id or new_run_id()
        arrived = snapshot_path(self.root, "extratos_emenda", run_id)
        current_amendment_lines(extracts.select(*LINE_COLUMNS)).write.parquet(arrived)
        batch = self.spark.read.parquet(arrived)
        touched = self.lines.touched(batch)
        old = self.lines.read(touched)
        lines = self.lines.write(batch if old is None else current_amendment_lines(old.unionByName(batch)), touched, run_id)
        new = self.lines.written(run_id)
        changes_path = snapshot_path(self.root, "mudancas_emenda", run_id)
        add_up_shares((1, new), *([] if old is None else [(-1, old)])).write.parquet(changes_path)

        changes = self.spark.read.parquet(changes_path)
        moved = self.shares.touched(changes)
        known, before = self.shares.read(moved), self.totals.read(moved)
        shares = self.shares.write(changes if known is None else merge_shares(known.unionByName(changes)), moved, run_id)
        totals = self.totals.write(summarize_shares(self.shares.written(run_id), self.municipios), moved, run_id)
        after = self.totals.written(run_id)
        publish(self.spark, self.root, {}, run_id,
                {self.lines.table: lines, self.shares.table: shares, self.totals.table: totals})
        return compare_summaries(after.limit(0) if before is None else before, after)


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """The municipalities and years whose summary was added, removed or changed."""
    sides = [df.select(*GROUP, F.struct(*MEASURES).alias(name)) for df, name in ((before, "antes"), (after, "depois"))]
    both = sides[0].join(sides[1], GROUP, "full_outer").where(~F.col("antes").eqNullSafe(F.col("depois")))
    action = F.when(F.col("antes").isNull(), "insert").when(F.col("depois").isNull(), "delete").otherwise("update")
    return both.select(*GROUP, action.alias("acao"), *[F.col(f"{side}.{m}").alias(f"{m}_{side}")
                                                       for m in MEASURES for side in ("antes", "depois")])


def incremental_marts(spark: SparkSession, tables_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """What the extracts from ``cutoff`` on change in the published amendment summary.

    The earlier extracts are published first; the later ones are then merged in.
    """
    t = Tables(spark, tables_dir)
    later = F.col("data_carga") >= F.lit(cutoff).cast("timestamp_ntz")
    upkeep = AmendmentUpkeep(spark, work_dir(spark, "incremental_marts"), t.municipios)
    upkeep.apply(t.emendas.where(~later))
    return upkeep.apply(t.emendas.where(later)).select(
        *GROUP, "acao", "total_emendas_antes", "total_emendas_depois", "total_pago_antes", "total_pago_depois")


INCREMENTAL_MARTS_SQL = f"""
WITH depois AS ({AMENDMENTS_BY_MUNICIPALITY_SQL}),
antes AS ({AMENDMENTS_BY_MUNICIPALITY_SQL.replace("FROM emendas", f"FROM emendas WHERE data_carga < TIMESTAMP '{UPSERT_CUTOFF}'")})
SELECT codigo_ibge, ano_loa,
       CASE WHEN a.total_emendas IS NULL THEN 'insert' WHEN d.total_emendas IS NULL THEN 'delete' ELSE 'update' END AS acao,
       a.total_emendas, d.total_emendas, a.total_pago, d.total_pago
FROM antes a FULL OUTER JOIN depois d USING (codigo_ibge, ano_loa)
WHERE (a.total_emendas, a.total_empenhado, a.total_pago, a.total_parlamentares, a.tipos_emenda)
      IS DISTINCT FROM (d.total_emendas, d.total_empenhado, d.total_pago, d.total_parlamentares, d.tipos_emenda)
"""
