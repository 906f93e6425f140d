"""Session helpers: the shared checkpoint folder and lineage cuts.

Jobs that hand out ids or reuse an intermediate result in several branches
cut lineage with a reliable checkpoint in the shared folder that the
cluster names in ``spark.checkpoint.dir``.  A reliable checkpoint survives
the loss of the executor that computed it, and pins values such as generated
ids so that every branch of a plan sees the same ones.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already given to the
    SparkContext).  The library never invents one: on a cluster it must be a
    shared file system, which only the deployment knows.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage"
            )
        # Local mode: one machine is the whole cluster, so a fresh temporary
        # folder is as shared as any.
        conf = tempfile.mkdtemp(prefix="apexsets-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for a written table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/apexsets-{name}-{uuid.uuid4().hex}"


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the checkpoint folder
    and cut its lineage.

    Used where nondeterministic columns (generated ids) must be identical in
    every branch that reads them, even after a lost executor forces a
    recomputation, and where one intermediate feeds several branches.  The
    checkpoint keeps the partitioning of ``df``, so the CPU-heavy steps after
    it keep their parallelism.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`stable`, but as a compressed table in the checkpoint folder.

    A checkpoint takes 8 bytes for each item of a set, and such a table about
    one, since few items make up many sets.  Use it for sets and their rows.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                   condition: Column | None = None) -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    Group keys such as a sales channel may be null and still form a group of
    their own; a plain equi-join would drop them.  ``right``'s copies of the
    keys are dropped from the result.  ``condition`` may refer to columns of
    both sides by their (distinct) names.
    """
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    if condition is not None:
        cond = condition if cond is None else cond & condition
    if cond is None:
        raise ValueError("join_null_safe needs at least one key or a condition")
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def spark_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
