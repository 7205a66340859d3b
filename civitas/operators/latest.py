"""Top row per key.

``row_number() == 1`` over a window is planned by Spark as a
``WindowGroupLimit``: each task keeps only its best row per key *before* the
shuffle, so a key holding a large share of the rows sends one row per task
through the exchange, not all of them.  The window's hash partitioning on the
key is then reused by joins on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__civitas_rank"


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def latest_rows(df: DataFrame, keys: Sequence[str | Column],
                order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in ``order``; null keys form one group.

    ``order`` must break every tie that matters: rows that still tie are
    assumed to be copies of each other.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_n_rows(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
               n: int, rank_col: str) -> DataFrame:
    """Keep the first ``n`` rows per key in ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
