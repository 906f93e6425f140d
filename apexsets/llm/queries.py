"""Corpus jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexsets.llm.bpe import decoder, encoder
from apexsets.llm.collocations import collocations
from apexsets.llm.decontamination import benchmark_matches
from apexsets.llm.embeddings import near_embeddings
from apexsets.llm.filter_audit import audit_filters, text_failures
from apexsets.llm.html_text import learn_blocks, main_text
from apexsets.llm.language import language_of, learn_languages
from apexsets.llm.lm_scoring import score_texts
from apexsets.llm.minhash import near_duplicates
from apexsets.llm.packing import pack_documents
from apexsets.llm.quality import class_probability, learn_quality
from apexsets.llm.tables import fold_of, read_table
from apexsets.llm.token_files import read_token_files, write_token_files
from apexsets.llm.toxicity import learn_toxicity, toxicity_of
from apexsets.session import scratch_path


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items: words hit, and which items."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1))))
    return (found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and give digests of both."""
    path = tokenizer_path("byte_bpe_50k.json")
    return (read_table(spark, data_dir, "documents").select("doc_id", encoder(path)("text").alias("ids"))
            .select("doc_id", "ids", decoder(path)("ids").alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents and mark the one of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies, with a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, having learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 3) == 1
    found = language_of(learn_languages(docs.where(~held_out)))("text")
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, having learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    score = class_probability(learn_quality(docs, labels.where(~held_out)))("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, having learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of("doc_id", 4) == 2
    score = toxicity_of(learn_toxicity(docs, labels.where(~held_out)))("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model of four fifths of them, and by word counts alone."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 5) == 1
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-equal embeddings of the same label and mark the one of each group to keep."""
    return near_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text(learn_blocks(pages))("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five usual document filters remove in every order: who drops what first, and at what cost."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return audit_filters(docs, labels, text_failures(F.col("text")), repeated="E")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens, and give each piece's place and a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
