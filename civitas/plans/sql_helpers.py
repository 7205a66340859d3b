"""Fragments for the reference SQL of queries (run by DuckDB in tests).

DuckDB divides decimals in binary floating point, so exact half-up rounding
of a quotient is spelled out with integer arithmetic here.
"""


def sql_ratio(num: str, den: str, out_type: str, factor: int = 1) -> str:
    """``factor × num / den`` rounded half up to ``out_type``'s scale, exactly."""
    scale = int(out_type.split(",")[1].rstrip(") "))
    a = f"(CAST(CAST(({num}) AS DECIMAL(38,4)) * 10000 AS HUGEINT) * {factor * 10 ** scale})"
    b = f"CAST(CAST(({den}) AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    return (f"(CASE WHEN ({den}) <> 0 THEN TRY_CAST(CAST({q} AS DECIMAL(38,0)) * {unit} "
            f"AS {out_type.upper()}) END)")
