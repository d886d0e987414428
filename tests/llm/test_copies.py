import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import copies


def test_fingerprints_combine():
    a, b = b"some text " * 9000, b"\x00" * 70000
    whole = copies.fingerprint(a + b)
    joined = 0
    for part in (0, 1):
        shift = 31 * (1 - part)
        one, two = (copies.fingerprint(x) >> shift & 0x7FFFFFFF for x in (a, b))
        joined = joined << 31 | copies.combine(one, two, len(b), part)
    assert joined == whole
    assert copies.fingerprint(b"") != copies.fingerprint(b"\x00") != copies.fingerprint(b"\x00\x00")


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").encode().lower()].append(key)
    return {k: (max(g), len(g), k == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for k in g}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


@pytest.mark.parametrize("hasher", [copies.fingerprint, lambda data: len(data) % 3])
def test_copies_with_odd_rows(spark, hasher):
    long = "word " * 40000
    texts = ["Same", "same", "sAME", None, "", "É", "é", long, long + "x", long.upper(), "emas", "one", "x\x00", "x"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1, "p") for i, t in rows], "doc_id long, text string, length int, print string")
    assert found(copies.copy_groups(df, hasher=hasher)) == expected(rows)
    assert copies.copy_groups(df.limit(0)).count() == 0


def test_rows_without_copies(spark):
    df = spark.createDataFrame([(1, "a", 7), (2, "A", 8), (3, None, 9)], "doc_id long, text string, kept int")
    assert sorted(map(tuple, copies.without_copies(df).collect())) == [(2, "A", 8), (3, None, 9)]


def test_unique_texts_outlive_repeated_and_missing_keys(spark):
    rows = [(1, "a"), (1, "b"), (2, "A"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (3, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(0))
    assert sorted(((r.doc_id, r.text) for r in copies.without_copies(df).collect()), key=str) == [(1, "b"), (2, "A"), (3, "d"), (None, "c")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_of_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert found(copies.document_copies(spark, root)) == expected(rows)
