"""Language identification by cross-parsing against labelled text.

Each language is represented by the suffix automaton of a sample of its text,
which recognises exactly the substrings of the sample.  A document is parsed
greedily into the longest phrases that occur in the sample (Ziv and Merhav,
"A measure of relative entropy between individual sequences", 1993).  The
number of phrases times the bits that name one, per letter, estimates the cross
entropy; the language with the smallest value wins.

A greedy parse only moves forward in the automaton and restarts at its root,
so each automaton becomes a table of moves.  Documents are cut into pieces of
``PIECE`` letters, and all pieces and languages advance one letter per step.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.samples import draw_texts
from civitas.llm.texts import add_text_columns

UNKNOWN = "und"
PIECE = 1024
LETTERS = regex.compile(r"\p{L}+")
#: Letters with a class of their own; rarer ones share ``SHARED`` classes.
OWN_CLASSES, SHARED = 95, 32


def letters_of(text: bytes | None) -> str:
    """The words of a text in lower case, with one space between them."""
    return " ".join(LETTERS.findall((text or b"").decode(errors="replace").lower()))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Moves of the smallest automaton for all substrings; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({}), link.append(0), length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 < length[q]:
                clone = len(moves)
                moves.append(dict(moves[q])), link.append(link[q]), length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    return moves


@dataclass
class LanguageModel:
    """Parse tables of all languages.  An entry holds the next row times four
    plus the phrases that end with the move."""

    languages: list[str]
    classes: np.ndarray   # code point -> letter class
    table: np.ndarray     # row x class
    roots: np.ndarray     # first row of each language
    phrase_bits: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Build the tables from a text of each language."""
        samples = {lang: t for lang, t in sorted(samples.items()) if t}
        common = Counter()
        for t in samples.values():
            common.update({c: n / len(t) for c, n in Counter(t).items()})
        # Letters of no sample need one class only; the tables stay as narrow as can be.
        own, shared = min(len(common), OWN_CLASSES), SHARED if len(common) > OWN_CLASSES else 1
        classes = (np.arange(0x110000) % shared + own).astype(np.uint8)
        for i, c in enumerate(sorted(common, key=lambda c: (-common[c], c))[:own]):
            classes[ord(c)] = i
        tables, roots, start = [], [], 0
        for t in samples.values():
            moves = suffix_automaton(classes[np.frombuffer(t.encode("utf-32-le"), np.uint32)].tolist())
            table = np.full((len(moves), own + shared), -1, np.int32)
            for state, row in enumerate(moves):
                table[state, list(row)] = list(row.values())
            known = table[0] >= 0
            restart = np.where(known, (table[0] + start) * 4 + 1, start * 4 + 2)
            restarted = np.broadcast_to(restart, table.shape)
            table = np.where(table >= 0, (table + start) * 4, restarted).astype(np.int32)
            table[0, ~known] = start * 4 + 1
            tables.append(table)
            roots.append(start)
            start += len(moves)
        return cls(list(samples), classes, np.concatenate(tables) if tables else np.zeros((0, 1), np.int32),
                   np.array(roots, np.int32), np.array([math.log2(len(t) + 1) for t in samples.values()]))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """The number of phrases of each text in each language."""
        symbols = self.classes[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)]
        sizes = np.array([len(t) for t in texts], np.int64)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        begin, size = (np.cumsum(sizes) - sizes)[owner] + inside, np.minimum(sizes[owner] - inside, PIECE)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []
        rows = np.repeat(self.roots[:, None], len(owner), 1)
        counts = np.zeros(rows.shape, np.int32)
        flat, width = self.table.ravel(), self.table.shape[1]
        for step, n in enumerate(active):
            entry = flat.take(rows[:, :n] * width + symbols[begin[:n] + step])
            counts[:, :n] += entry & 3
            rows[:, :n] = entry >> 2
        counts += rows != self.roots[:, None]
        out = np.zeros((len(texts), len(self.roots)))
        np.add.at(out, owner, counts.T)
        return out


def fit_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                  passages: int = 100, passage_chars: int = 300) -> LanguageModel:
    """Learn every language of ``labelled`` from a bounded sample.

    Per language, ``passages`` different texts are drawn by their hash, and a
    passage of ``passage_chars`` characters is taken from a place in each that
    the hash decides.  Copies of one text count once.  Rows without a text or a
    language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("label")).where(F.col("text").rlike(r"\p{L}"))
    labelled = rows.select("label", F.xxhash64("text").alias("hash"))
    room = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    start = (F.pmod("hash", room) + 1).cast("int")
    samples: dict[str, list[str]] = {}
    for r in draw_texts(labelled, rows.select("text"), passages, F.substring("text", start, F.lit(passage_chars))):
        samples.setdefault(r.label, []).append(letters_of(r.value.encode()))
    return LanguageModel.fit({k: " ".join(v) for k, v in samples.items()})


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add the predicted language to every document.

    New columns, which replace input columns of these names: ``lang_pred``,
    ``score`` (0 to 1, the share of the winner when each further phrase makes a
    language e times less likely) and ``phrase_letters`` (mean phrase length; near 1
    when no learned language explains the text).  A null text, a text without
    letters, or a model without languages gives ``und`` with score 0.  Ties go
    to the first language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: list[bytes | None], _) -> list[pa.Array]:
        model = shared.value
        words = [letters_of(t) for t in texts]
        if not model.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), pa.array([0.0] * len(texts))]
        counts = model.phrases(words)
        cost = counts * model.phrase_bits
        best = cost.argmin(1)
        lead = np.arange(len(texts))
        score = 1 / np.exp((cost[lead, best][:, None] - cost) / model.phrase_bits[best][:, None]).sum(1)
        letters = np.array([len(w) for w in words])
        known = letters > 0
        return [pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]),
                pa.array(np.where(known, score, 0.0)),
                pa.array(letters / np.maximum(counts[lead, best], 1))]

    return add_text_columns(docs, text, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                         T.StructField("phrase_letters", T.DoubleType())], predict)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them.

    The documents whose id has a CRC-32 divisible by 5 are held out.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(spark, docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.drop("text")
