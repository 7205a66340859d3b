"""Text expressions: accent folding, white-space cleaning, trigram similarity."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combining diacritical marks, dropped after canonical decomposition.
COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def _precomposed_fold_table() -> tuple[str, str]:
    """Map every precomposed character to its base letter.

    Spark has no Unicode normalization function, so decomposition is applied
    as a character translation.  The table is derived from the Unicode
    database: a character is mapped when its canonical decomposition is one
    base character followed by combining marks (U+0300 to U+036F).
    Characters without such a decomposition (ß, ø, æ, đ) are left alone.
    """
    sources, targets = [], []
    for code_point in range(0x80, 0x3000):
        char = chr(code_point)
        decomposed = unicodedata.normalize("NFD", char)
        if decomposed == char:
            continue
        marks = [c for c in decomposed if 0x300 <= ord(c) <= 0x36F]
        base = "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F)
        if marks and len(base) == 1:
            sources.append(char)
            targets.append(base)
    return "".join(sources), "".join(targets)


_FOLD_FROM, _FOLD_TO = _precomposed_fold_table()


def strip_accents(col: Column) -> Column:
    """Remove accents from composed and decomposed characters alike."""
    return F.regexp_replace(F.translate(col, _FOLD_FROM, _FOLD_TO), COMBINING_MARKS, "")


def fold_name(col: Column) -> Column:
    """Lower case without accents; every other character is kept.

    ``São João d'Aliança`` becomes ``sao joao d'alianca``.  Folding is
    idempotent and insensitive to case and to composed or decomposed accents.
    """
    return strip_accents(F.lower(col))


def squeeze_spaces(col: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def fold_clean(col: Column) -> Column:
    """Cleaned and folded name: white space squeezed, lower case, no accents."""
    return fold_name(squeeze_spaces(col))


def upper_trim(col: Column) -> Column:
    """Party abbreviations and other codes: trimmed and upper-cased."""
    return F.upper(F.trim(col))


# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def trigrams(col: Column) -> Column:
    """Distinct trigram set of a text, as an array of strings.

    The text is lower-cased and split into words at every character that is
    not a letter or digit; each word is padded with two spaces before and one
    after, and all its three-character substrings are taken.  A null or
    word-less text gives an empty array.
    """
    words = F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)
    grams = F.flatten(F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.length(w) + 1),
            lambda i: F.substr(F.concat(F.lit("  "), w, F.lit(" ")), i, F.lit(3)))))
    return F.coalesce(F.array_distinct(grams), F.array().cast("array<string>"))


def jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two distinct-valued arrays; 0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)).cast("double") / union)


def trigram_similarity(a: Column, b: Column) -> Column:
    """Trigram similarity of two texts, 0 to 1; symmetric; accents not folded."""
    return jaccard(trigrams(a), trigrams(b))
