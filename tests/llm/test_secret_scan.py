import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import secret_scan

NAMED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in NAMED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    names = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
    return *(sum(k == i for _, k, _ in found) for i in range(3)), hashlib.sha256(names.encode()).hexdigest()


def check(rows, texts):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == expected(texts[r.doc_id]), r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_secrets_of_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    check(secret_scan.document_secrets(spark, root).collect(), texts)


def test_odd_rows_and_random_tokens(spark, tmp_path):
    rng = random.Random(3)
    letters = secret_scan.DIGITS + secret_scan.LETTERS.upper() + secret_scan.LETTERS
    # All credentials here are made up for the test.
    texts = [None, "", "é\U0001f600 token=abcdefgh1 password: a secret:zzzzzzzzz", "password=secret:abcdefgh", "AKIA" + "B" * 12 + " AKIAB", "f" * 40 + "g" + "0" * 31,
             "API_KEY = 'x.y-z_12345' " * 200, "at " + "".join(rng.choice(letters) for _ in range(40)), "at " + "a1" * 60]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    check(rows, dict(enumerate(texts)))
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[7] == "random:3:43" and "random" not in spans[8]


def test_keys_among_names_and_paths(spark):
    rng = random.Random(1)
    words = "user account service manager request handler update network stream monitor local python index report daily version archive internal template default public".split()
    lower = secret_scan.LETTERS
    # Keys, names and paths are made up for the test.
    keys = ["".join(rng.choice(alphabet) for _ in range(n)) for alphabet in (lower, lower + lower.upper(), lower + secret_scan.DIGITS) for n in (24, 32, 40) for _ in range(20)]
    plain = [joint.join(rng.choice(words).title() if not joint else rng.choice(words) for _ in range(5)) for joint in ("/", "_", "-", "") for _ in range(100)]
    df = spark.createDataFrame([(i, f"see {token} there") for i, token in enumerate(keys + plain)], "doc_id long, text string")
    found = [r.key for r in secret_scan.scan(df).where("kind = 'random'").collect()]
    assert len(found) == len(set(found)) and sum(k < len(keys) for k in found) > 0.9 * len(keys)
    assert sum(k >= len(keys) for k in found) < 0.05 * len(found)


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "token=abcdefgh1", "a"), (1, "token=abcdefgh1", "a"), (1, None, "b"), (None, "secret: abcdefgh2", "c"), (None, "", "d")]  # made up
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string").withColumn("row", F.lit(7)).withColumn("value", F.lit("x"))
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.spans) for r in found) == [(0, 0, ""), (0, 1, "assign:0:17"), (1, 0, ""), (1, 1, "assign:0:15"), (1, 1, "assign:0:15")]
    df.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert secret_scan.document_secrets(spark, f"{tmp_path}/none").count() == 0
