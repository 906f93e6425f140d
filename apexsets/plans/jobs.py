"""File-to-file batch jobs over a landing folder, for ``spark-submit``.

Usage::

    spark-submit -m apexsets.plans.jobs JOB INPUT OUTPUT \\
        [--map-partitions N] [--shuffle-partitions N] [--output-partitions N]

``INPUT`` is a file, a folder of any depth or a glob of text files in the
job's format (no header, fixed schema).  Of a landing folder that holds
``plain/``, ``keyed/`` and ``tab/`` sub-folders, the job reads its own.  The job refuses an
existing ``OUTPUT``, writes its result lines as a headerless one-column
text folder ``OUTPUT/result`` (``OUTPUT/keyed`` and ``OUTPUT/plain`` for
``tab-to-plain``), malformed lines with file and line number as
``OUTPUT/quarantine`` (Parquet), and prints the number of result rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stable
from ..sources.landing import parse_keyed, parse_plain, parse_tab, read_landing_files
from .landing import (
    maximal_lines_job_core,
    maximal_rows_generated_ids_job_core,
    maximal_rows_job_core,
    maximal_sets_job_core,
    tab_to_plain_core,
)

JOBS = {
    "maximal-sets": (maximal_sets_job_core, parse_plain, "itemset"),
    "maximal-lines": (maximal_lines_job_core, parse_plain, "line"),
    "maximal-rows": (maximal_rows_job_core, parse_keyed, "line"),
    "maximal-rows-generated-ids": (maximal_rows_generated_ids_job_core, parse_plain, "line"),
    "tab-to-plain": (tab_to_plain_core, parse_tab, None),
}


KINDS = {parse_plain: "plain", parse_keyed: "keyed", parse_tab: "tab"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Lines that are neither valid nor blank/empty, with file and line number."""
    return parsed.where(~F.col("status").isin("valid", "blank", "empty"))


def write_lines(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write one string column as a headerless text folder; fails if ``path`` exists."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").text(path)


def run(spark: SparkSession, job: str, src: str, dst: str, map_partitions: int | None = None,
        shuffle_partitions: int | None = None, output_partitions: int | None = None) -> int:
    """Run one job from ``src`` to ``dst``; returns the number of result rows."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; one of {sorted(JOBS)}")
    if _exists(spark, dst):
        raise FileExistsError(f"output path exists: {dst}")
    core, parser, column = JOBS[job]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        kind = KINDS[parser]
        own = f"{src.rstrip('/')}/{kind}"
        lines = read_landing_files(spark, own if "*" not in src and _exists(spark, own) else src, kind)
        if map_partitions:
            lines = lines.repartition(map_partitions)
        lines = stable(lines)
        quarantine_of(parser(lines)).write.mode("errorifexists").parquet(f"{dst}/quarantine")
        result = stable(core(lines))
        if column is None:
            write_lines(result.select(F.concat_ws(",", F.col("id").cast("string"), "line")), f"{dst}/keyed",
                        output_partitions)
            write_lines(result.select("line"), f"{dst}/plain", output_partitions)
        else:
            write_lines(result.select(column), f"{dst}/result", output_partitions)
        return result.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("--map-partitions", type=int)
    ap.add_argument("--shuffle-partitions", type=int)
    ap.add_argument("--output-partitions", type=int)
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"apexsets-{a.job}").getOrCreate()
    n = run(spark, a.job, a.input, a.output, a.map_partitions, a.shuffle_partitions, a.output_partitions)
    print(n)


if __name__ == "__main__":
    main()
