"""Sources: declared raw schemas, seeded dimensions and file readers."""

from civitas.sources.raw import RAW_SCHEMAS, Tables, read_raw
from civitas.sources.seeds import (
    OFFICES, REGIONS, SOURCES, STATES, offices_df, regions_df, states_df)

__all__ = ["RAW_SCHEMAS", "Tables", "read_raw", "OFFICES", "REGIONS", "SOURCES",
           "STATES", "offices_df", "regions_df", "states_df"]
