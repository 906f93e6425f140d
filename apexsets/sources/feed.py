"""The keyed basket feed: current baskets, canonical sets and the quarantine.

The feed delivers baskets keyed by a sender-given id.  Rows can arrive twice
(identical in every column) and an id can be re-sent later with a corrected
line.  The *current* basket of an id is the row that arrived last
(greatest ``ingest_ts``); among rows tied on ``ingest_ts`` the greatest line
in code-point order wins and a null line loses to any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.itemsets import (
    ALLOWED_LINE,
    SEPARATORS,
    STATUS_EMPTY,
    STATUS_VALID,
    itemset_text,
    line_status,
    set_size,
    strip_bom,
)

FEED_COLUMNS = ["id", "line", "user_id", "channel", "event_ts", "ingest_ts"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_feed").select(*FEED_COLUMNS)


def current_baskets(feed: DataFrame, keep: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """One current row per basket id, the latest arrival winning.

    ``versions`` counts the distinct ``(ingest_ts, line)`` pairs of the id, a
    null line counting as a value, so re-deliveries count once.  The winner is
    picked with one ``max`` over a struct ordered by the tie rule (Spark
    orders null before any string), which aggregates map-side before the
    shuffle by id.  Columns that the rule puts after the last one of ``keep``
    cannot change it, so they are not shuffled and not returned.
    """
    order = ["ingest_ts", "line", "user_id", "channel", "event_ts"]
    order = order[:1 + max(order.index(c) for c in ["line", *keep] if c != "id")]
    return (feed.groupBy("id")
            .agg(F.max(F.struct(*order)).alias("w"),
                 F.count_distinct(F.struct("ingest_ts", "line")).alias("versions"))
            .select("id", *[f"w.{c}" for c in FEED_COLUMNS if c in order],
                    F.col("versions").cast("bigint").alias("versions")))


def with_status(df: DataFrame, line: str = "line") -> DataFrame:
    return df.withColumn("status", line_status(line))


def canonical_baskets(current: DataFrame) -> DataFrame:
    """Current baskets with a valid line as ``(id, items, n, itemset)``."""
    return canonical_rows(current, keep=["id"])


def canonical_rows(df: DataFrame, keep, line: str = "line") -> DataFrame:
    """Rows of ``df`` whose line is valid, with ``items``, ``n`` and ``itemset``.

    The line is split and cast once; validity and the canonical array are
    both derived from those columns.
    """
    keep = list(keep)
    cols = [c for c in keep if c != line]
    s = strip_bom(line)
    toks = (df.select(*cols, F.col(line).alias("_line"),
                      F.array_remove(F.split(s, SEPARATORS), "").alias("_toks"),
                      s.rlike(ALLOWED_LINE).alias("_chars"))
            .select(*cols, "_line", "_toks", "_chars", F.col("_toks").try_cast("array<bigint>").alias("_vals")))
    valid = (F.col("_line").isNotNull() & (F.size("_toks") > 0) & F.col("_chars")
             & (F.size(F.array_compact("_vals")) == F.size("_vals")))
    out = toks.where(valid).select(*cols, "_line", F.array_sort(F.array_distinct("_vals")).alias("items"))
    if line in keep:
        out = out.withColumnRenamed("_line", line)
    else:
        out = out.drop("_line")
    return out.select(*keep, "items", set_size("items").alias("n"), itemset_text("items").alias("itemset"))


def line_reason(line: str = "line"):
    """Why a line cannot be read: 'null', 'empty' or 'invalid'; null when valid."""
    status = line_status(line)
    return (F.when(F.col(line).isNull(), F.lit("null"))
            .when(status == STATUS_EMPTY, F.lit("empty"))
            .when(status != STATUS_VALID, F.lit("invalid")))


def quarantine(feed: DataFrame) -> DataFrame:
    """Distinct feed rows whose line is not valid, with the reason.

    All versions count, superseded ones included; identical rows count once.
    """
    return (feed.select("id", "ingest_ts", "line").distinct()
            .select("id", "ingest_ts", "line", line_reason("line").alias("reason"))
            .where(F.col("reason").isNotNull()))


__all__ = [
    "FEED_COLUMNS", "read_table", "read_feed", "current_baskets", "canonical_baskets",
    "canonical_rows", "line_reason", "quarantine",
]
