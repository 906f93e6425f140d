"""Intermediate tables and other small helpers that several corpus operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apexsets.session import scratch_path

Model = TypeVar("Model")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, never this table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """A fixed fold number of a row: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, id_col: str, most_rows: int, by: str | None = None) -> DataFrame:
    """About `most_rows` rows of `df`, or all if there are fewer, chosen by a hash of the id.

    With `by`, every value of that column gets an equal part of the rows, as far
    as it has them.  For fitting classifiers only.  The choice does not depend on
    row order or partitioning.
    """
    place = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    rows = df.select(F.struct("*").alias("row"), (F.col(by) if by else F.lit(1)).alias("own_group"), place.alias("place"))
    sizes = rows.groupBy(F.col("own_group").alias("group")).agg(F.count("*").alias("rows"))
    share = sizes.select("group", (F.lit(float(most_rows)) / F.count("*").over(Window.partitionBy()) / F.col("rows")).alias("share"))
    return rows.join(F.broadcast(share), F.col("own_group").eqNullSafe(F.col("group"))).where("place < share").select("row.*")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model on a bounded sample inside one task, so that the driver gets the model alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        table = pa.Table.from_batches(rows) if rows else empty
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(table))], pa.binary())], ["model"])

    empty = sample.limit(0).toArrow()
    one = sample.repartition(1).sortWithinPartitions(F.xxhash64(*sample.columns))
    found = one.mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(empty)
