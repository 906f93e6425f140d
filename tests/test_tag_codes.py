from apexsets.plans.tag_codes import decode_tags, encode_tags, read_encoded

# Made up for the test: case, spaces, the empty string, composed and decomposed letters, and a letter beyond 16 bits.
ROWS = [(1, ["b", "a", "a", None]), (2, ["B", " a", ""]), (1, ["\U0001f600"]), (3, ["\u00e9", "e\u0301", "\uffee"]),
        (4, []), (5, None), (6, [None]), (7, ["a"]), (7, ["a"]), (8, ["x, y 1"])]


def test_codes_have_no_gaps_and_translate_back(spark, tmp_path):
    encode_tags(spark.createDataFrame(ROWS, "id bigint, tags array<string>"), f"{tmp_path}/out")
    want = {}
    for key, tags in ROWS:
        want.setdefault(key, set()).update(t for t in tags or [] if t is not None)
    want = {key: sorted(tags) for key, tags in want.items() if tags}
    every = sorted(set().union(*want.values()))
    dictionary = spark.read.parquet(f"{tmp_path}/out/dictionary")
    assert sorted(map(tuple, dictionary.collect())) == list(enumerate(every, 1))
    lines = read_encoded(spark, f"{tmp_path}/out")
    assert dict(map(tuple, lines.collect())) == {k: " ".join(str(every.index(t) + 1) for t in v) for k, v in want.items()}
    assert dict(map(tuple, decode_tags(lines, dictionary).collect())) == want


def test_no_tags_give_no_lines(spark, tmp_path):
    encode_tags(spark.createDataFrame([(1, [])], "id bigint, tags array<string>"), f"{tmp_path}/out")
    assert read_encoded(spark, f"{tmp_path}/out").count() == 0
