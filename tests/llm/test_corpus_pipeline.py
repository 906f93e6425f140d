"""The corpus pipeline over a whole data folder."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == columns and 0 < kept.count() <= rows
    final = corpus_pipeline.run(spark, sf0001)
    assert final.select("doc_id").distinct().count() == final.count() < rows
    assert final.where(F.size("token_ids") == 0).count() == 0


def test_documents_without_an_id_stay_unless_they_repeat_a_benchmark_item(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where(F.size(F.split("text", " ")) > 12).first()["text"]
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (None, None), (None, item), (1, "one text"), (2, "one text"), (3, item)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(kept) == sorted([(None, "one text"), (None, "one text"), (None, None), (None, item), (1, "one text"), (3, item)], key=str)
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, sf0001)
    assert rows(clean) == sorted([(None, "one text"), (None, "one text"), (None, None), (1, "one text")], key=str)
