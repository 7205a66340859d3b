"""Identifier expressions: hashed tax numbers and municipality codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.sources.seeds import STATE_CODES


def hash_person_id(cpf: Column) -> Column:
    """SHA-256 of the canonical 11-digit tax number, lower-case hex.

    The ASCII digits are kept in order; 1 to 11 digits are left-padded with
    zeros to 11, anything else gives null.  Punctuation, spaces and dropped
    leading zeros never change the hash.  The hash identifies a person and
    must be handled as personal data.
    """
    digits = F.regexp_replace(cpf, "[^0-9]", "")
    n = F.length(digits)
    return F.when((n >= 1) & (n <= 11), F.sha2(F.lpad(digits, 11, "0"), 256))


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, "[^0-9]", "")


def is_municipality_code(code: Column) -> Column:
    """Exactly seven ASCII digits; null input gives false."""
    return F.coalesce(code.rlike(r"^[0-9]{7}\z"), F.lit(False))


def state_of_code(code: Column) -> Column:
    """State code (first two digits) of a valid municipality code, else null."""
    return F.when(is_municipality_code(code), F.substring(code, 1, 2).cast("smallint"))


def is_state_code(uf: Column) -> Column:
    """One of the 27 seeded state codes; null gives false."""
    return F.coalesce(uf.isin(STATE_CODES), F.lit(False))


def region_of_state(uf: Column) -> Column:
    """Region code: the first digit of the state code."""
    return (uf.cast("int") / 10).cast("int").cast("smallint")
