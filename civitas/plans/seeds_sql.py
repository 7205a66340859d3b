"""Seeded dimensions as SQL ``VALUES`` lists, for the reference SQL of queries."""

from civitas.sources.seeds import OFFICES, REGIONS, STATES


def _quote(v) -> str:
    return "'" + str(v).replace("'", "''") + "'" if isinstance(v, str) else str(v)


def values_cte(name: str, columns: list[str], rows: list[tuple]) -> str:
    body = ", ".join("(" + ", ".join(_quote(v) for v in row) + ")" for row in rows)
    return f"{name}({', '.join(columns)}) AS (VALUES {body})"


STATES_CTE = values_cte("seed_uf", ["codigo_uf", "uf", "estado", "codigo_regiao"], STATES)
REGIONS_CTE = values_cte("seed_regiao", ["codigo_regiao", "regiao"], REGIONS)
OFFICES_CTE = values_cte("seed_cargo", ["codigo_tse", "nome_cargo", "esfera", "abrangencia"], OFFICES)
