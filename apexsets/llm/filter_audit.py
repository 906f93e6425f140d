"""Audit of a chain of text filters: what each removes, in every order of the filters.

Each document gets a set of bits, one for each filter that it fails.  Conditions on the
text alone are column expressions.  Whether an earlier document has the same text is a
left-semi join on the text's hash, its exact text and a smaller id; only texts whose hash
occurs twice take part.  The failing ids are united with those of the other filters, and
counts by combination of bits answer every question about every order, since there are
few combinations however many documents there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from apexsets.llm.hash_filter import hash_filter, may_hold
from apexsets.llm.tables import stored

#: What the audit of whole documents returns, as plain SQL over `documents` and `labels`.
DOCUMENT_AUDIT_SQL = (Path(__file__).parent / "filter_audit.sql").read_text()
SPACE = "[\\x20\\x09-\\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Usual conditions for dropping a text, by letter.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: more than
    3% of the characters are A to Z.  D: a sign that prose seldom holds.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeated_texts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of `docs` (id, hash, text, ...) whose exact text a row with a smaller id has too.

    `hashes` holds the same rows' hashes, from a table that is cheap to read.
    """
    shared = hashes.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1")
    words = hash_filter(shared, "hash")

    @arrow_udf(BooleanType())
    def shared_hash(found: pa.Array) -> pa.Array:
        return pa.array(may_hold(words, found.to_numpy()))

    suspects = docs.where(shared_hash("hash"))
    first = (suspects.groupBy("hash", "text").agg(F.min("id").alias("first_id"))
             .withColumnsRenamed({"hash": "first_hash", "text": "first_text"}))
    return suspects.join(first, (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text"))
                         & (F.col("first_id") < F.col("id")), "left_semi")


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], repeated: str, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang", good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """What each filter removes at each step of every order of the filters, for each part of `docs`.

    `failures` gives conditions on the column `text` by a letter each; `repeated` is the
    letter of the filter that drops all copies of a text but the one with the smallest id.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley).  The last is what the step's filter removes, summed over all orders.

    Null texts count as empty, a null part as an empty string.  Rows that repeat an id
    count each; a null id is neither smaller nor larger than another.  Labels of a
    document that are repeated count once.  An empty table has no parts.
    """
    letters = [*failures, repeated]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    rows = stored(texts.select("id", "part", "hash", bits.alias("bits"), F.lit(1).alias("rows")), "filter-bits")

    copies = repeated_texts(texts, rows).select("id", "part", "hash", F.lit(1 << len(failures)).alias("bits"), F.lit(0).alias("rows"))
    failed = rows.union(copies).groupBy("id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(good_col) == 1).alias("good"), F.max(F.col(toxic_col) == 1).alias("toxic"))
    counts = (failed.join(marks, "id", "left").groupBy("part", "bits")
              .agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic")))
    return interactions(counts, letters)


def interactions(counts: DataFrame, letters: list[str]) -> DataFrame:
    """Replay all orders of the filters on counts by combination of failures: (part, bits, rows, good, toxic)."""
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    bits_of = lambda text: sum((F.when(F.contains(text, F.lit(letter)), 1 << k).otherwise(0) for k, letter in enumerate(letters)), F.lit(0))
    steps = (counts.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
             .withColumn("own", bits_of(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", bits_of(F.substring("filter_order", F.lit(1), F.col("step") - 1))))
    fails = F.col("bits").bitwiseAND(F.col("own")) > 0
    reached = F.col("bits").bitwiseAND(F.col("before")) == 0
    total = lambda condition, value="rows": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")
    # A document is removed by each of the filters that it fails in an equal part of all orders.
    share = F.floor(F.lit(factorial(len(letters))) / F.greatest(F.bit_count("bits"), F.lit(1)))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
        F.coalesce(F.sum(F.when(fails, F.col("rows") * share)), F.lit(0)).cast("long").alias("shapley"))
