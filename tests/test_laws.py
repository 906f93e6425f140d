"""Laws that tie queries together, checked on the sf0.001 tables."""

from pyspark.sql import functions as F

from apexsets.plans import baskets, landing


def ids(df, col="id"):
    return {r[0] for r in df.select(col).collect()}


def test_dominated_rows_complement_maximal_rows(spark, sf0001):
    canon = ids(baskets.canonical_baskets(spark, sf0001))
    dom = ids(baskets.dominated_rows(spark, sf0001))
    maxi = ids(baskets.maximal_rows(spark, sf0001))
    assert dom | maxi == canon and not (dom & maxi)
    assert ids(baskets.containment_pairs(spark, sf0001), "sub_id") == dom


def test_maximal_per_item_is_maximal_sets_times_items(spark, sf0001):
    m = baskets.maximal_sets(spark, sf0001)
    expect = {(i, r.itemset) for r in m.collect() for i in r.items}
    got = {(r.item, r.itemset) for r in baskets.maximal_per_item(spark, sf0001).collect()}
    assert got == expect


def test_merges_give_the_whole_result(spark, sf0001):
    whole = {r.itemset for r in baskets.maximal_sets(spark, sf0001).collect()}
    assert {r.itemset for r in baskets.merge_daily_maximal(spark, sf0001).collect()} == whole
    job = {r.itemset for r in landing.maximal_sets_job(spark, sf0001).collect()}
    per_file = landing.maximal_sets_per_file(spark, sf0001).select(
        F.split("itemset", " ").cast("array<bigint>").alias("items"))
    from apexsets.operators.maximal import merge_maximal
    assert {r.itemset for r in merge_maximal(per_file).collect()} == job


def test_count_maximal_laws(spark, sf0001):
    c = baskets.count_maximal(spark, sf0001).first()
    assert c.n_sets <= c.n_lines <= c.n_rows <= c.n_input and c.n_sets <= c.n_distinct


def test_row_to_maximal_cover_of_maximal_row_is_itself(spark, sf0001):
    r2m = baskets.row_to_maximal(spark, sf0001)
    rows = baskets.maximal_rows(spark, sf0001)
    joined = rows.join(r2m, "id")
    assert joined.where(F.col("cover") != F.col("itemset")).count() == 0
    assert r2m.where("n_maximal < 1").count() == 0
