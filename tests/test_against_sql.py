"""Queries against their plain-SQL statements, run by DuckDB on sf0.01."""

import pytest

from apexsets.plans import baskets, landing, tag_codes
from apexsets.plans.sql_statements import sql_statements
from compare import diff, duck, duck_rows, spark_rows

QUERIES = {
    "current_baskets": baskets.current_baskets_query,
    "canonical_baskets": baskets.canonical_baskets,
    "quarantine_bad_lines": baskets.quarantine_bad_lines,
    "maximal_sets": baskets.maximal_sets,
    "maximal_rows": baskets.maximal_rows,
    "maximal_lines": baskets.maximal_lines,
    "count_maximal": baskets.count_maximal,
    "item_postings": baskets.item_postings,
    "item_support": baskets.item_support,
    "suffix_postings": baskets.suffix_postings,
    "maximal_per_item": baskets.maximal_per_item,
    "containment_pairs": baskets.containment_pairs,
    "dominated_rows": baskets.dominated_rows,
    "row_to_maximal": baskets.row_to_maximal,
    "maximal_coverage": baskets.maximal_coverage,
    "duplicate_sets": baskets.duplicate_sets,
    "set_size_histogram": baskets.set_size_histogram,
    "top_largest_maximal": baskets.top_largest_maximal,
    "precondition_report": baskets.precondition_report,
    "fingerprint": baskets.fingerprint,
    "unknown_items": baskets.unknown_items,
    "maximal_sets_named": baskets.maximal_sets_named,
    "reconcile_published": baskets.reconcile_published,
}
OPTIONAL = {
    "maximal_sets_per_day": baskets.maximal_sets_per_day,
    "maximal_sets_per_user": baskets.maximal_sets_per_user,
    "maximal_sets_per_channel": baskets.maximal_sets_per_channel,
    "merge_daily_maximal": baskets.merge_daily_maximal,
    "bundle_baskets": baskets.bundle_baskets,
    "bundle_support": baskets.bundle_support,
    "merge_prior_results": baskets.merge_prior_results,
    "nonmaximal_published_lines": baskets.nonmaximal_published_lines,
    "uncovered_baskets": baskets.uncovered_baskets,
    "feed_quality_report": baskets.feed_quality_report,
    "fingerprint_collisions": baskets.fingerprint_collisions,
    "parse_plain_lines": landing.parse_plain_lines,
    "parse_keyed_lines": landing.parse_keyed_lines,
    "parse_tab_lines": landing.parse_tab_lines,
    "distinct_lines": landing.distinct_lines,
    "maximal_sets_per_file": landing.maximal_sets_per_file,
    "maximal_sets_job": landing.maximal_sets_job,
    "maximal_lines_job": landing.maximal_lines_job,
    "maximal_rows_job": landing.maximal_rows_job,
    "tab_to_plain_job": landing.tab_to_plain_job,
    "encode_tags_job": tag_codes.encode_tags_job,
    "verify_published_result": landing.verify_published_result,
}
ALL = {**QUERIES, **OPTIONAL}
SQL = sql_statements()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(n for n in ALL if n in SQL))
def test_query_matches_sql(spark, sf001, con, name):
    got = spark_rows(ALL[name](spark, sf001))
    want = duck_rows(con, SQL[name])
    assert got == want, diff(got, want)


ODD = ["current_baskets", "canonical_baskets", "quarantine_bad_lines", "maximal_sets", "maximal_rows",
       "maximal_lines", "count_maximal", "feed_quality_report", "parse_keyed_lines",
       "maximal_sets_per_channel", "bundle_support"]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os
    return os.path.join(data_root, "odd")
