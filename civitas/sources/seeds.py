"""Seeded dimensions: regions, states, elective offices and data sources.

These are fixed, short lists, so joins against them are broadcast: their
size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Regions of the country: (codigo_regiao, nome).  The first digit of a state
# code is its region.
REGIONS = [
    (1, "Norte"),
    (2, "Nordeste"),
    (3, "Sudeste"),
    (4, "Sul"),
    (5, "Centro-Oeste"),
]

# The 27 federative units: (codigo_uf, sigla, nome, codigo_regiao).
STATES = [
    (11, "RO", "Rondônia", 1),
    (12, "AC", "Acre", 1),
    (13, "AM", "Amazonas", 1),
    (14, "RR", "Roraima", 1),
    (15, "PA", "Pará", 1),
    (16, "AP", "Amapá", 1),
    (17, "TO", "Tocantins", 1),
    (21, "MA", "Maranhão", 2),
    (22, "PI", "Piauí", 2),
    (23, "CE", "Ceará", 2),
    (24, "RN", "Rio Grande do Norte", 2),
    (25, "PB", "Paraíba", 2),
    (26, "PE", "Pernambuco", 2),
    (27, "AL", "Alagoas", 2),
    (28, "SE", "Sergipe", 2),
    (29, "BA", "Bahia", 2),
    (31, "MG", "Minas Gerais", 3),
    (32, "ES", "Espírito Santo", 3),
    (33, "RJ", "Rio de Janeiro", 3),
    (35, "SP", "São Paulo", 3),
    (41, "PR", "Paraná", 4),
    (42, "SC", "Santa Catarina", 4),
    (43, "RS", "Rio Grande do Sul", 4),
    (50, "MS", "Mato Grosso do Sul", 5),
    (51, "MT", "Mato Grosso", 5),
    (52, "GO", "Goiás", 5),
    (53, "DF", "Distrito Federal", 5),
]

STATE_CODES = [code for code, _, _, _ in STATES]
STATE_ABBREVIATIONS = [abbr for _, abbr, _, _ in STATES]

# Elective offices in insert order (the surrogate id follows this order):
# (codigo_tse, nome, esfera, abrangencia).
OFFICES = [
    (11, "Prefeito", "Municipal", "Município"),
    (12, "Vice-Prefeito", "Municipal", "Município"),
    (13, "Vereador", "Municipal", "Município"),
    (3, "Governador", "Estadual", "Estado"),
    (4, "Vice-Governador", "Estadual", "Estado"),
    (7, "Deputado Estadual", "Estadual", "Estado"),
    (8, "Deputado Distrital", "Estadual", "Estado"),
    (6, "Deputado Federal", "Federal", "Estado"),
    (5, "Senador", "Federal", "Estado"),
    (1, "Presidente", "Federal", "Nacional"),
    (2, "Vice-Presidente", "Federal", "Nacional"),
]

# Declared data sources: (codigo, nome, orgao, url, formato, frequencia).
SOURCES = [
    ("G01", "IBGE Cidades", "IBGE", "https://cidades.ibge.gov.br/", "API / JSON", "Anual"),
    ("G02", "SIDRA / Agregados", "IBGE", "https://sidra.ibge.gov.br/", "API REST", "Variável"),
    ("G03", "API de Localidades", "IBGE", "https://servicodados.ibge.gov.br/api/v1/localidades/", "API REST", "Eventual"),
    ("G04", "Censo 2022", "IBGE", "https://censo2022.ibge.gov.br/", "CSV / API", "Decenal"),
    ("G05", "Malhas Territoriais", "IBGE", "https://www.ibge.gov.br/geociencias/malhas-territoriais.html", "GeoJSON", "Eventual"),
    ("E01", "Repositório Eleitoral", "TSE", "https://dadosabertos.tse.jus.br/dataset/", "CSV", "Pós-eleição"),
    ("E03", "CEPESP Data", "FGV/CEPESP", "https://cepesp.io/", "API / CSV", "Pós-eleição"),
    ("P04", "Portal Transparência - Emendas", "CGU", "https://portaldatransparencia.gov.br/emendas", "API / CSV", "Diária"),
    ("I01", "Obras.gov.br", "Min. Gestão", "https://obras.gov.br/", "API / CSV", "Mensal"),
    ("F01", "SICONFI / Finbra", "Tesouro Nacional", "https://siconfi.tesouro.gov.br/", "API / CSV", "Anual"),
]


def regions_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REGIONS, "codigo_regiao smallint, regiao string")


def states_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        STATES, "codigo_uf smallint, uf string, estado string, codigo_regiao smallint")


def offices_df(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *row) for i, row in enumerate(OFFICES)]
    return spark.createDataFrame(
        rows, "id_cargo int, codigo_tse smallint, nome_cargo string, esfera string, abrangencia string")
