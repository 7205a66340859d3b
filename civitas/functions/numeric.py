"""Safe arithmetic for indicators: no error on zero divisors or overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, result_type: str,
          factor: int | None = None) -> Column:
    """``factor × numerator / denominator`` rounded half up to the type's scale.

    Null when an operand is null, the divisor is zero or the rounded value
    does not fit ``result_type`` (a ``decimal(p,s)``).  The arithmetic is
    exact decimal arithmetic: the numerator is widened to ``decimal(20,4)``
    (money, counts and areas fit without loss), so Spark keeps at least 13
    fractional digits in the quotient before the final half-up rounding.
    """
    scale = int(result_type.split(",")[1].rstrip(") "))
    num = numerator.try_cast("decimal(20,4)")
    if factor is not None:
        num = num * F.lit(factor).cast(f"decimal({len(str(abs(factor)))},0)")
    quotient = F.try_divide(num, denominator)
    return F.round(quotient, scale).try_cast(result_type)
