"""Queries and batch-job cores over landed transaction files.

The job cores take the table of physical lines ``(file, line_no, text)``
and return result DataFrames; :mod:`apexsets.plans.jobs` wraps them with
file reading, quarantine and writing.  The ``(spark, data_dir)`` functions
read the lines from the ``landed_lines`` table under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.itemsets import STATUS_VALID, itemset_text, parse_items, set_size, trim_ends
from ..operators.containment import dominated_sids, set_table
from ..operators.maximal import maximal_sets as maximal_of
from ..session import stable
from ..sources.feed import canonical_rows, read_table
from ..sources.landing import (
    parse_keyed,
    parse_plain,
    parse_tab,
    read_landed_table,
    tokens_as_written,
)
from .baskets import reconcile_sets


def _parsed(df: DataFrame, keep) -> DataFrame:
    """Valid parsed rows with ``items``, ``n`` and ``itemset`` added."""
    keep = list(keep)
    return (df.where(F.col("status") == STATUS_VALID)
            .select(*keep, parse_items("line").alias("items"))
            .select(*keep, "items", set_size("items").alias("n"), itemset_text("items").alias("itemset")))


def _maximal_records(records: DataFrame) -> DataFrame:
    """Records (with ``items``) whose set no record's set strictly contains."""
    m = maximal_of(records).select("itemset")
    return records.join(m, "itemset", "left_semi")


# -- job cores -----------------------------------------------------------------

def with_generated_ids(valid: DataFrame) -> DataFrame:
    """Give every row a unique 64-bit id, pinned by a reliable checkpoint so
    that every later step, and any recomputation, sees the same ids."""
    return stable(valid.withColumn("id", F.monotonically_increasing_id()))


def maximal_sets_job_core(lines: DataFrame) -> DataFrame:
    """Each maximal set of the valid plain lines once: ``(itemset, n)``."""
    rows = _parsed(parse_plain(lines), ["file", "line_no"])
    return maximal_of(rows).select("itemset", "n")


def maximal_lines_job_core(lines: DataFrame) -> DataFrame:
    """Each distinct spelling of a valid plain line whose set is maximal."""
    rows = _parsed(parse_plain(lines), ["file", "line_no", "line"])
    return (_maximal_records(rows)
            .select(trim_ends("line").alias("line"), "itemset").distinct())


def maximal_rows_generated_ids_job_core(lines: DataFrame) -> DataFrame:
    """Valid plain lines whose set is maximal, repeats included, with generated ids."""
    valid = parse_plain(lines).where(F.col("status") == STATUS_VALID).select("file", "line_no", "line", "status")
    rows = _parsed(with_generated_ids(valid), ["file", "line_no", "id", "line"])
    return (_maximal_records(rows)
            .select("file", "line_no", "id", trim_ends("line").alias("line"), "itemset"))


def maximal_rows_job_core(lines: DataFrame) -> DataFrame:
    """Keyed records whose set no record strictly contains, given ids and repeats kept."""
    rows = _parsed(parse_keyed(lines), ["file", "line_no", "id", "line"])
    return (_maximal_records(rows)
            .select("file", "line_no", "id", trim_ends("line").alias("line"), "itemset"))


def tab_to_plain_core(lines: DataFrame) -> DataFrame:
    """Valid tab-file rows as ``(file, line_no, id, line)`` with the item
    tokens as written joined by single spaces."""
    return (parse_tab(lines).where(F.col("status") == STATUS_VALID)
            .select("file", "line_no", "id", tokens_as_written("line").alias("line")))


# -- queries -------------------------------------------------------------------

def parse_plain_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain landed files, one row per physical line, with a parse status."""
    return parse_plain(read_landed_table(spark, data_dir))


def parse_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed landed files read into id and item line, malformed lines marked."""
    return parse_keyed(read_landed_table(spark, data_dir))


def parse_tab_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated landed files read into id and a space-separated item line."""
    return parse_tab(read_landed_table(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid plain line, repeats included, with a unique 64-bit id."""
    valid = parse_plain(read_landed_table(spark, data_dir)).where(F.col("status") == STATUS_VALID)
    return with_generated_ids(valid.select("file", "line_no")).select("file", "line_no", "id")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid plain lines as exact text after commas become spaces."""
    valid = parse_plain(read_landed_table(spark, data_dir)).where(F.col("status") == STATUS_VALID)
    return valid.select("line").distinct()


def maximal_sets_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each plain file, the maximal sets among its own valid lines."""
    rows = _parsed(parse_plain(read_landed_table(spark, data_dir)), ["file", "line_no"])
    return maximal_of(rows, "items", ["file"]).select("file", "itemset", "n")


def maximal_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over plain files: each maximal set once, in canonical form."""
    return maximal_sets_job_core(read_landed_table(spark, data_dir))


def maximal_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over plain files: each distinct spelling whose set is maximal."""
    return maximal_lines_job_core(read_landed_table(spark, data_dir))


def maximal_rows_generated_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over plain files without ids: generated ids, maximal lines kept."""
    return maximal_rows_generated_ids_job_core(read_landed_table(spark, data_dir))


def maximal_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over keyed files: every maximal record with its given id."""
    return maximal_rows_job_core(read_landed_table(spark, data_dir))


def tab_to_plain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated files rewritten as id and space-separated item tokens."""
    return tab_to_plain_core(read_landed_table(spark, data_dir))


def verify_published_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published result lines against the maximal sets recomputed from the
    tab-separated input files; also flags published sets that another
    published set strictly contains."""
    tab = tab_to_plain_core(read_landed_table(spark, data_dir)).select("line")
    left = maximal_of(_parsed(tab.withColumn("status", F.lit(STATUS_VALID)), []))
    pub = stable(canonical_rows(read_table(spark, data_dir, "prior_results"), []))
    sets = set_table(pub)
    nonmax = (sets.join(dominated_sids(sets), "sid", "left_semi").select(itemset_text("items").alias("itemset"))
              .withColumn("nm", F.lit(True)))
    rec = reconcile_sets(left, pub)
    return (rec.join(nonmax, "itemset", "left")
            .select("itemset", "status",
                    (F.col("status").isin("both", "right_only") & F.coalesce(F.col("nm"), F.lit(False))).alias("right_nonmaximal")))
