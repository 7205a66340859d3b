"""Preparation of a text corpus for language-model training.

``STAGES`` lists the steps in order.  A step takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the step before kept and ``sf_dir`` the tables' folder.
All steps but the last return the columns of ``documents``.  ``run`` applies
them, writing each result to the shared folder before the next step reads it,
so a lost executor never costs more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.contamination import mark_contamination
from civitas.llm.language import UNKNOWN, fit_languages, identify_languages
from civitas.llm.lines import drop_repeated_lines
from civitas.llm.pieces import decode_ids, encode_texts, fit_scores, stored
from civitas.llm.simhash import near_duplicate_classes
from civitas.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words and those that no labelled language explains.

    Where a text shares hardly any letter pair with a language's sample, the
    mean phrase is one letter long.  Texts under 20 characters are too short for
    that test and pass it.
    """
    found = identify_languages(spark, docs, fit_languages(docs))
    foreign = (F.col("phrase_letters") < 1.5) & (F.length("text") >= 20)
    return found.where((F.col("lang_pred") != UNKNOWN) & ~foreign).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that documents share only in the first of them."""
    kept = drop_repeated_lines(spark, docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    copies = near_duplicate_classes(spark, docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = mark_contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenizer's ids of every document, the best other ids for augmentation,
    and whether the first decode to its text."""
    found = F.col("segmentations")
    # The text's digest is enough to compare with, and keeps the text out of the second pass.
    coded = encode_texts(spark, docs, n=2, scores=fit_scores(docs)).select(
        "doc_id", "lang", "source", F.sha2("text", 256).alias("digest"), found[0]["ids"].alias("ids"),
        F.try_element_at(found, F.lit(2))["ids"].alias("other_ids"))
    return decode_ids(spark, stored(spark, coded)).select(
        "doc_id", "lang", "source", "ids", "other_ids", F.size("ids").alias("n_pieces"),
        F.col("digest").eqNullSafe(F.sha2("decoded", 256)).alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
