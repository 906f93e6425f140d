"""Transaction text files from a landing folder.

Three formats land:

* plain files: one transaction per line, items separated by spaces or commas;
* keyed files: ``id,items`` (split at the first comma only);
* tab files: ``id<TAB>item,item,...``.

A landing folder is handled as a table of physical lines ``(file, line_no,
text)``.  :func:`read_landing_files` builds that table from real text files;
parsing then works on the table, so files already loaded into a table (as
many ingestion systems do) take the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.itemsets import (
    BOM,
    STATUS_EMPTY,
    STATUS_VALID,
    line_status,
    line_tokens,
    trim_ends,
)

PLAIN_PREFIX = "landing/plain/"
KEYED_PREFIX = "landing/keyed/"
TAB_PREFIX = "landing/tab/"

LINES_SCHEMA = StructType([
    StructField("file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("text", StringType(), False),
])


def read_landing_files(spark: SparkSession, source: str, kind: str | None = None) -> DataFrame:
    """Read text files as ``(file, line_no, text)``.

    ``source`` is a file, a folder of any depth, or a glob.  With a ``kind``
    (``plain``, ``keyed`` or ``tab``) every file is of that format, whatever its
    folder is called.  Without one, the folder of that name decides, and files
    outside such folders are plain.  ``file`` is ``landing/``, the format and
    the path below the format's folder, e.g. ``landing/plain/dt=.../part.txt``,
    or the whole path if there is no such folder.  Lines end at LF, and a final LF
    opens no further line.  CR is kept, as it is part of the line until parsed;
    a file's byte order mark is not.

    Large files are read in splits: a line's number is its place in its split
    plus the lines of all earlier splits of the file.
    """
    raw = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(source)
           .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                   F.monotonically_increasing_id().alias("place"), F.col("value").alias("text")))
    splits = raw.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    known = F.regexp_extract(path, f"/(({kind or 'plain|keyed|tab'})/.*)$", 1)
    name = F.when(known != "", known).otherwise(F.concat(F.lit(kind or "plain"), F.regexp_extract(path, "^[^:]*:/*(/.*)$", 1)))
    return (raw.join(splits, ["path", "split"])
            .select(F.concat(F.lit("landing/"), name).alias("file"), (F.col("place") + F.col("shift")).alias("line_no"), "text"))


def read_landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/landed_lines.parquet").select("file", "line_no", "text")


def clean_text(text="text") -> Column:
    """Drop one leading U+FEFF and one trailing CR."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(c, "^" + BOM, ""), r"\r\z", "")


def parse_id(text: Column) -> Column:
    """A decimal id: spaces trimmed, optional sign and ASCII digits in signed 64 bits; else null."""
    t = F.regexp_replace(text, "^ +| +$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_plain(lines: DataFrame) -> DataFrame:
    """Plain files: ``(file, line_no, line, status)``; commas read as spaces."""
    line = F.translate(clean_text("text"), ",", " ")
    return (lines.where(F.col("file").startswith(PLAIN_PREFIX))
            .select("file", "line_no", line.alias("line"))
            .withColumn("status", line_status("line")))


def _keyed_status(text: Column, sep_found: Column, id_col: Column, line: Column) -> Column:
    status = line_status(line)
    return (F.when(text == "", "blank")
            .when(~sep_found | id_col.isNull() | (status == "invalid"), "malformed")
            .when(status == STATUS_EMPTY, "empty")
            .otherwise(STATUS_VALID))


def parse_keyed(lines: DataFrame) -> DataFrame:
    """Keyed files ``id,items``: ``(file, line_no, id, line, status)``.

    Only the first comma separates the id; later commas belong to the item
    part and act as item separators.  A header line is malformed.
    """
    t = lines.where(F.col("file").startswith(KEYED_PREFIX)).select("file", "line_no", clean_text("text").alias("t"))
    pos = F.instr(F.col("t"), ",")
    found = pos > 0
    head = F.when(found, F.substring_index(F.col("t"), ",", 1))
    line = F.when(found, F.expr("substring(t, instr(t, ',') + 1)"))
    t = t.select("file", "line_no", "t", found.alias("found"), parse_id(head).alias("id"), line.alias("line"))
    return t.select("file", "line_no", "id", "line",
                    _keyed_status(F.col("t"), F.col("found"), F.col("id"), F.col("line")).alias("status"))


def parse_tab(lines: DataFrame) -> DataFrame:
    """Tab files ``id<TAB>item,item,...``: ``(file, line_no, id, line, status)``,
    the item part with every comma made a space."""
    t = lines.where(F.col("file").startswith(TAB_PREFIX)).select("file", "line_no", clean_text("text").alias("t"))
    found = F.instr(F.col("t"), "\t") > 0
    head = F.when(found, F.substring_index(F.col("t"), "\t", 1))
    line = F.when(found, F.translate(F.expr("substring(t, instr(t, '\t') + 1)"), ",", " "))
    t = t.select("file", "line_no", "t", found.alias("found"), parse_id(head).alias("id"), line.alias("line"))
    return t.select("file", "line_no", "id", "line",
                    _keyed_status(F.col("t"), F.col("found"), F.col("id"), F.col("line")).alias("status"))


def plain_spelling(line="line") -> Column:
    """A parsed plain line with space, TAB, CR and LF removed at both ends."""
    return trim_ends(line)


def tokens_as_written(line="line") -> Column:
    """Item tokens as written, in order, repeats kept, joined by single spaces."""
    return F.array_join(line_tokens(line), " ")
