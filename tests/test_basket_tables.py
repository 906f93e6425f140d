"""What basket queries store and send between their steps, and in which order large results come."""

import os

import pytest
from apexsets.operators.containment import set_table
from apexsets.plans import baskets
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """A made-up feed: baskets of 1 to 40 items, many of them inside others."""
    folder = str(tmp_path_factory.mktemp("feed"))
    line = F.expr("array_join(transform(sequence(id % 7, id % 7 + id % 40), x -> x * 1000), ' ')")
    (spark.range(400).select("id", line.alias("line"), (F.col("id") % 5).alias("user_id"), F.lit("web").alias("channel"),
                             F.timestamp_seconds("id").alias("event_ts"), F.timestamp_seconds("id").alias("ingest_ts"))
     .write.parquet(f"{folder}/basket_feed.parquet"))
    return folder


def tables_of(monkeypatch, module, run):
    """The columns of each table that a module stores while `run` builds its result."""
    tables, store = [], module.stable
    monkeypatch.setattr(module, "stable", lambda df: tables.append(set(df.columns)) or store(df))
    run()
    return tables


def falls_in_partitions(df, size):
    """Whether a column never rises within a partition."""
    rows = df.select(F.spark_partition_id().alias("part"), size.alias("size")).collect()
    return all(a.size >= b.size for a, b in zip(rows, rows[1:]) if a.part == b.part)


def test_stored_sets_take_few_bytes_an_item(spark):
    df = spark.range(5000).select(F.expr("transform(sequence(1, 40), x -> x * 100000 + (id * x) % 97)").alias("items"))
    stored = set_table(df)
    size = sum(os.path.getsize(f.removeprefix("file:")) for f in stored.inputFiles())
    assert 0 < size < 2 * stored.select(F.sum("n")).first()[0]


def test_size_histogram_stores_each_set_once(spark, feed_dir, monkeypatch):
    tables = tables_of(monkeypatch, baskets, lambda: baskets.set_size_histogram(spark, feed_dir))
    assert tables == [{"items", "n", "baskets", "sid"}]


def test_dominated_rows_store_ids_and_sets_only(spark, feed_dir, monkeypatch):
    assert tables_of(monkeypatch, baskets, lambda: baskets.dominated_rows(spark, feed_dir)) == [{"id", "items", "n"}]


def test_largest_covers_come_first(spark, feed_dir):
    covers = baskets.row_to_maximal(spark, feed_dir)
    assert covers.count() == 400 and falls_in_partitions(covers, F.size(F.split("cover", " ")))


def test_coverage_does_not_join_pairs_to_baskets(spark, feed_dir):
    plan = baskets.maximal_coverage(spark, feed_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_item_postings_of_the_largest_sets_come_first(spark, feed_dir):
    assert falls_in_partitions(baskets.item_postings(spark, feed_dir), F.col("n"))
