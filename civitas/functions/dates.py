"""Calendar expressions: date parts, semester, day of week and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names in Portuguese, January first (the calendar's default locale).
MONTH_NAMES_PT = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
                  "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]


def semester(d: Column) -> Column:
    """1 for January to June, else 2."""
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("smallint")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("smallint")


def month_name(d: Column, names: list[str] | None = None) -> Column:
    names = names or MONTH_NAMES_PT
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
