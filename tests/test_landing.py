"""Landed text files: reading real files with line numbers, and the three formats."""

import os
import tempfile

from apexsets.plans import jobs
from apexsets.sources.landing import parse_keyed, parse_plain, parse_tab, read_landing_files


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def _landing():
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    # Made-up transaction files for the test, with a BOM, CR line ends,
    # a header, blank lines and bad tokens.
    _write(root, "plain/dt=1/a.txt", "﻿1 2 3\r\n2 3\r\n1,2\n\n12a 3\n1 2 3 4 \n")
    _write(root, "keyed/dt=1/b.csv", "id,items\n7,1 2\n8,1,2,3\n9\n x ,4\n10,\n11, 5 6 \n")
    _write(root, "tab/dt=1/c.tsv", "1\t3,2,2\n2\t\n3 4\n4\t1, 2\n")
    return root


def test_read_and_parse(spark):
    root = _landing()
    lines = read_landing_files(spark, root)
    got = {(r.file, r.line_no): r.text for r in lines.collect()}
    assert got[("landing/plain/dt=1/a.txt", 1)] == "1 2 3\r"  # the byte order mark is not text
    assert got[("landing/plain/dt=1/a.txt", 4)] == ""
    assert ("landing/plain/dt=1/a.txt", 7) not in got
    plain = {r.line_no: (r.line, r.status) for r in parse_plain(lines).collect()}
    assert plain == {1: ("1 2 3", "valid"), 2: ("2 3", "valid"), 3: ("1 2", "valid"), 4: ("", "empty"),
                     5: ("12a 3", "invalid"), 6: ("1 2 3 4 ", "valid")}
    keyed = {r.line_no: (r.id, r.line, r.status) for r in parse_keyed(lines).collect()}
    assert keyed[1][2] == "malformed"
    assert keyed[2] == (7, "1 2", "valid")
    assert keyed[3] == (8, "1,2,3", "valid")
    assert keyed[4] == (None, None, "malformed")
    assert keyed[5][2] == "malformed"
    assert keyed[6] == (10, "", "empty")
    assert keyed[7] == (11, " 5 6 ", "valid")
    tab = {r.line_no: (r.id, r.line, r.status) for r in parse_tab(lines).collect()}
    assert tab == {1: (1, "3 2 2", "valid"), 2: (2, "", "empty"), 3: (None, None, "malformed"),
                   4: (4, "1  2", "valid")}


def test_job_writes_result_and_refuses_existing_output(spark):
    root = _landing()
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    n = jobs.run(spark, "maximal-sets", root, out, output_partitions=1)
    assert n == 1
    lines = [l for f in os.listdir(os.path.join(out, "result")) if f.startswith("part-")
             for l in open(os.path.join(out, "result", f)).read().splitlines()]
    assert lines == ["1 2 3 4"]
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert {(r.file, r.line_no) for r in q.collect()} == {("landing/plain/dt=1/a.txt", 5)}
    try:
        jobs.run(spark, "maximal-sets", root, out)
        raise AssertionError("existing output accepted")
    except FileExistsError:
        pass
    out2 = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    assert jobs.run(spark, "tab-to-plain", root, out2) == 2


def test_line_numbers_hold_across_splits_and_depths(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    texts = {"plain/top.txt": "".join(f"{i} {i + 1}\n" for i in range(300)), "plain/a/b/c/deep.txt": "5 6\r\r\n\n7"}
    for name, text in texts.items():
        _write(root, name, text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_landing_files(spark, root)
        assert lines.rdd.getNumPartitions() > 0
        got = {(r.file, r.line_no): r.text for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wanted = {(f"landing/{n}", i): line for n, t in texts.items() for i, line in enumerate(t.removesuffix("\n").split("\n"), 1)}
    assert got == wanted
    one = read_landing_files(spark, f"{root}/plain/a/b/c/*.txt")
    assert {r.line_no: r.line for r in parse_plain(one).collect()} == {1: "5 6\r", 2: "", 3: "7"}


def test_the_job_decides_the_format_not_the_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "plain/my orders+1.csv", "7,1 2\n8,1 2 3\n")
    lines = read_landing_files(spark, f"{root}/plain/my orders+1.csv", "keyed")
    assert [(r.id, r.line) for r in parse_keyed(lines).orderBy("line_no").collect()] == [(7, "1 2"), (8, "1 2 3")]
    assert lines.first().file == f"landing/keyed{root}/plain/my orders+1.csv"
    assert jobs.run(spark, "maximal-rows", f"{root}/plain", f"{root}/out") == 1
