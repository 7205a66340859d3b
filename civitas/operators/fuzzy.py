"""Trigram similarity join without comparing all pairs.

Scoring every pair of names within a block grows with the product of the
two sides.  This join is exact for a Jaccard threshold ``t > 0`` and only
scores pairs that share a *prefix* trigram:

* trigrams are ordered globally by ascending frequency (rare first);
* a set ``x`` keeps its first ``|x| - ceil(t·|x|) + 1`` trigrams;
* if ``J(x, y) >= t`` then ``|x ∩ y| >= t·max(|x|, |y|)``, so the two
  prefixes must share a trigram (prefix filtering: Chaudhuri, Ganti and
  Kaushik, ICDE 2006; Bayardo, Ma and Srikant, WWW 2007).

Candidates are equi-joined on (block, trigram), filtered by the size bound
``t·|x| <= |y| <= |x|/t`` and verified with the exact score.  Frequent
trigrams rarely enter a prefix, which keeps the candidate join free of the
hot keys that a plain trigram join would have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.text import jaccard, trigrams
from civitas.session import checkpoint_dir

_EPS = 1e-9


def _prefix_tokens(df: DataFrame, id_col: str, blocks: Sequence[str], grams: str, size: str,
                   freq: DataFrame, threshold: float) -> DataFrame:
    exploded = df.select(id_col, *blocks, size, F.explode(grams).alias("__tri"))
    ranked = exploded.join(freq, "__tri", "inner")
    w = Window.partitionBy(id_col).orderBy(F.col("__freq").asc(), F.col("__tri").asc())
    keep = F.col(size) - F.ceil(F.lit(threshold) * F.col(size) - F.lit(_EPS)) + 1
    return (ranked.withColumn("__pos", F.row_number().over(w))
            .where(F.col("__pos") <= keep).select(id_col, *blocks, "__tri"))


def trigram_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                 left_text: str, right_text: str, blocks: Sequence[str],
                 threshold: float, score_col: str = "similaridade",
                 left_extra: Sequence[str] = (), right_extra: Sequence[str] = ()) -> DataFrame:
    """All (left, right) pairs of the same block whose trigram similarity is at
    least ``threshold``; equals scoring every pair of the block.

    ``left_id`` and ``right_id`` must identify rows of their side.  Returns
    ``left_id``, ``right_id``, the block columns, the ``*_extra`` columns of
    each side and ``score_col``.  Each side's trigram sets are computed once
    and checkpointed to the shared checkpoint folder, because the frequency
    count, the prefixes and the verification all read them.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    checkpoint_dir(left.sparkSession)
    lg = (left.select(left_id, *blocks, *left_extra, trigrams(F.col(left_text)).alias("__lg"))
          .withColumn("__ls", F.size("__lg")).checkpoint())
    rg = (right.select(right_id, *blocks, *right_extra, trigrams(F.col(right_text)).alias("__rg"))
          .withColumn("__rs", F.size("__rg")).checkpoint())
    freq = (lg.select(F.explode("__lg").alias("__tri"))
            .unionByName(rg.select(F.explode("__rg").alias("__tri")))
            .groupBy("__tri").agg(F.count(F.lit(1)).alias("__freq")))
    lp = _prefix_tokens(lg, left_id, blocks, "__lg", "__ls", freq, threshold)
    rp = _prefix_tokens(rg, right_id, blocks, "__rg", "__rs", freq, threshold)
    candidates = lp.join(rp, [*blocks, "__tri"], "inner").select(left_id, right_id, *blocks).distinct()
    scored = (candidates.join(lg, [left_id, *blocks], "inner").join(rg, [right_id, *blocks], "inner")
              .where((F.lit(threshold) * F.col("__ls") <= F.col("__rs") + _EPS)
                     & (F.lit(threshold) * F.col("__rs") <= F.col("__ls") + _EPS))
              .withColumn(score_col, jaccard(F.col("__lg"), F.col("__rg"))))
    return scored.where(F.col(score_col) >= threshold).select(
        left_id, right_id, *blocks, *left_extra, *right_extra, score_col)
