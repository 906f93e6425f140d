"""The line rule, canonical text, spellings and the fingerprint."""

import pytest
from pyspark.sql import functions as F

from apexsets.functions.itemsets import fingerprint, itemset_text, line_status, parse_items, spelling

CASES = [
    # line, status, canonical text (None unless valid)
    ("1 2 3 5", "valid", "1 2 3 5"),
    ("1 4 5 ", "valid", "1 4 5"),
    ("  3  1 ", "valid", "1 3"),
    ("2 10", "valid", "2 10"),
    ("10 2 2", "valid", "2 10"),
    ("-3 007", "valid", "-3 7"),
    ("+5,1", "valid", "1 5"),
    ("1, 2,3\t4\r", "valid", "1 2 3 4"),
    ("﻿7 8", "valid", "7 8"),
    ("90000000000 1", "valid", "1 90000000000"),
    ("9223372036854775807", "valid", "9223372036854775807"),
    ("9223372036854775808", "invalid", None),
    ("12345678901234567890", "invalid", None),
    ("1 12a", "invalid", None),
    ("n/a", "invalid", None),
    ("1.5", "invalid", None),
    ("0x1F", "invalid", None),
    ("１２", "invalid", None),
    ("null", "invalid", None),
    ("-", "invalid", None),
    ("+", "invalid", None),
    ("1 +-2", "invalid", None),
    ("", "empty", None),
    ("   ", "empty", None),
    (" , ,\t", "empty", None),
    (None, "empty", None),
]


def test_line_rule(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    out = {r["i"]: r for r in df.select(
        "i", line_status("line").alias("status"),
        F.when(line_status("line") == "valid", itemset_text(parse_items("line"))).alias("itemset")).collect()}
    for i, (line, status, text) in enumerate(CASES):
        assert out[i]["status"] == status, line
        assert out[i]["itemset"] == text, line


def test_fingerprint_matches_jvm_string_hash(spark):
    texts = ["1 2 3 5", "7622 11069 18915", "13935 14167", "", "-3 7", "9223372036854775807 1"]

    def java_hash(s):
        h = 0
        for ch in s:
            h = (31 * h + ord(ch)) % (1 << 32)
        return h - (1 << 32) if h >= (1 << 31) else h

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", fingerprint("t")).collect()}
    assert got["1 2 3 5"] == 1501319659
    assert got["7622 11069 18915"] == got["13935 14167"] == 210805192
    for t in texts:
        assert got[t] == java_hash(t)


@pytest.mark.parametrize("line,expected", [
    ("1,2", "1 2"), (" 2 1\r\n", "2 1"), ("﻿ 007  3 ", "007  3"), ("1 2 ", "1 2"),
])
def test_spelling(spark, line, expected):
    assert spark.createDataFrame([(line,)], "l string").select(spelling("l")).first()[0] == expected
