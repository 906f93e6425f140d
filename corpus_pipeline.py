"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Every stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns those it keeps with the columns of `documents`; the
last one adds token ids.  Each result is written as a table before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexsets.llm.bpe import decoder, encoder
from apexsets.llm.decontamination import benchmark_matches
from apexsets.llm.language import language_of, learn_languages
from apexsets.llm.minhash import near_duplicates
from apexsets.llm.quality import class_probability, learn_quality
from apexsets.llm.queries import tokenizer_path
from apexsets.llm.tables import read_table, stored

LEAST_QUALITY = 0.3
#: Least share of a document's letters that must be in its main language.
LEAST_LANGUAGE_SHARE = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier calls bad.  Empty ones stay: it cannot tell."""
    weights = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(class_probability(weights)("text") >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those without a main language."""
    found = language_of(learn_languages(docs))("text")
    return docs.where(found["score"] >= LEAST_LANGUAGE_SHARE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and repeated rows once.

    Documents without an id are not compared; all of them stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").distinct().select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item.  Those without an id go by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = benchmark_matches(docs.select(key.alias("leaked"), "text"), read_table(spark, data_dir, "benchmark"), "leaked")
    bad = found.where(F.size("matches") > 0).select("leaked")
    return docs.join(bad, key == bad["leaked"], "left_anti")


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids, and give its text as those ids decode."""
    path = tokenizer_path("byte_bpe_50k.json")
    return docs.withColumn("token_ids", encoder(path)("text")).withColumn("text", decoder(path)("token_ids"))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
