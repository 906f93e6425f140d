"""Write string tag sets as integer transaction files, with a dictionary to translate results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.itemsets import itemset_text
from ..session import scratch_path, stable
from ..sources.feed import read_table
from .jobs import write_lines
from .tags import pooled_tags


def tag_dictionary(sets: DataFrame) -> DataFrame:
    """Number the distinct tags of ``sets`` from 1 without gaps, in code-point order: ``(code, tag)``.

    Tags are sorted in ranges, one range a task.  A tag's code is its place in
    its range plus the size of all ranges before it, so no task sorts them all.
    """
    # A generated id holds the partition in its upper 31 bits and the place there in the lower 33.
    tags = stable(sets.select(F.explode("tags").alias("tag")).distinct()
                  .repartitionByRange("tag").sortWithinPartitions("tag")
                  .withColumn("place", F.monotonically_increasing_id())
                  .select("tag", F.shiftright("place", 33).alias("range"), (F.col("place") % (1 << 33)).alias("place")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row a range, however many tags there are.
    starts = (tags.groupBy("range").agg(F.count("*").alias("tags"))
              .select("range", F.coalesce(F.sum("tags").over(before), F.lit(0)).alias("start")))
    return tags.join(F.broadcast(starts), "range").select((F.col("start") + F.col("place") + 1).alias("code"), "tag")


def encode_tags(tag_rows: DataFrame, out: str) -> None:
    """Write ``out/dictionary`` (Parquet: code, tag) and ``out/keyed`` (text lines ``id,codes``).

    ``tag_rows`` has the columns id and tags; rows of one id are pooled.  Codes
    ascend in a line, and so do the tags they stand for.  Null tags count for
    nothing, and ids without a tag get no line.  Fails if a folder exists.
    """
    spark = tag_rows.sparkSession
    sets = stable(pooled_tags(tag_rows))
    tag_dictionary(sets).write.mode("errorifexists").parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    lines = (sets.select("id", F.explode("tags").alias("tag")).join(dictionary, "tag")
             .groupBy("id").agg(itemset_text(F.array_sort(F.collect_list("code"))).alias("line")))
    write_lines(lines.select(F.concat_ws(",", F.col("id").cast("string"), "line")), f"{out}/keyed")


def read_encoded(spark: SparkSession, out: str) -> DataFrame:
    """The lines that :func:`encode_tags` wrote: ``(id, line)``."""
    part = F.split("value", ",", 2)
    return spark.read.text(f"{out}/keyed").select(part[0].cast("bigint").alias("id"), part[1].alias("line"))


def decode_tags(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Translate lines of codes back into sorted tag arrays: ``(id, tags)``."""
    codes = lines.select("id", F.explode(F.split("line", " ").cast("array<bigint>")).alias("code"))
    return codes.join(dictionary, "code").groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def encode_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document's tags as a transaction line, and read the written lines back."""
    out = scratch_path(spark, "tag-codes")
    encode_tags(read_table(spark, data_dir, "tag_sets"), out)
    return read_encoded(spark, out)
