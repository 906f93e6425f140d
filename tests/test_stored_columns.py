"""Jobs store no column that follows from the others, and list no pairs where a yes or no will do."""

import pytest
from apexsets.operators import maximal
from apexsets.operators.containment import set_table
from apexsets.plans import baskets, landing
from apexsets.session import stable


def stored_columns(monkeypatch, module, query, spark, folder):
    """The columns of each table that a query of the module stores between its steps."""
    stored = []
    monkeypatch.setattr(module, "stable", lambda df: stored.append(set(df.columns)) or stable(df))
    query(spark, folder)
    return stored


@pytest.mark.parametrize("query,stored", [
    (landing.maximal_rows_generated_ids_job, [{"file", "line_no", "line", "status", "id"}]),
    (landing.maximal_rows_job, []),
    (landing.maximal_lines_job, []),
])
def test_file_jobs_store_only_generated_ids(spark, sf0001, monkeypatch, query, stored):
    assert stored_columns(monkeypatch, landing, query, spark, sf0001) == stored


def test_sets_are_stored_without_signatures(spark):
    assert set(set_table(spark.createDataFrame([([1, 2],)], "items array<bigint>")).columns) == {"items", "sid", "n"}


@pytest.mark.parametrize("query,tables", [
    (baskets.reconcile_published, 1),
    (baskets.maximal_sets_per_channel, 0),
    (baskets.top_largest_maximal, 1),
    (baskets.count_maximal, 2),
])
def test_basket_queries_store_sets_once_and_without_their_text(spark, sf0001, monkeypatch, query, tables):
    stored = stored_columns(monkeypatch, baskets, query, spark, sf0001)
    assert len(stored) == tables and not any("itemset" in columns for columns in stored)
