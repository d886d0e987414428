import os
import re

import pytest

from trafficlens.llm import benchmark_leaks


def words_of(text):
    lower = "".join(c.lower() if c < "\x7f" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_leaks(texts, items, width=10):
    """Lay every run of every item against every place of every text."""
    runs = {}
    for item, text in items:
        words = words_of(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = []
    for key, text in texts:
        words, hit, held = words_of(text), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(words) - size + 1):
                if (found := runs.get(tuple(words[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    held |= found
        out.append((key, len(words), len(hit), sorted(str(i) for i in held if i is not None)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r[0], r.n_words, r.n_hit, r["items"]) for r in df.collect()), key=str)


def test_leaks_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks.word_blocks, "__defaults__", (40,))
    passage = " ".join(f"p{i}" for i in range(25))
    items = [(1, passage), (2, "Short ITEM"), (3, None), (4, "?!"), (10, passage[:60] + " other end of an item"), (None, "no key here"), (2, "été")]
    texts = [(1, "before, " + passage.replace(" ", " -\n") + " after"), (2, None), (3, ""), (4, passage[:27]), (5, "a short item, short\titem"), (5, "short; no key here"), (None, passage[20:] * 2),
             (6, "x " * 500 + passage[9:70]), (7, "Été été ÉTÉ"), (8, "short items")]
    df = spark.createDataFrame([(*t, "z", 1) for t in texts], "doc_id long, text string, item string, row int")
    bench = spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, width int")
    assert found(benchmark_leaks.leaks(df, bench)) == plain_leaks(texts, items)
    assert [r[2] for r in found(benchmark_leaks.leaks(df, bench.limit(0)))] == [0] * len(texts)
    assert benchmark_leaks.leaks(df.limit(0), bench).count() == 0

    rest = {(r.doc_id, r.text) for r in benchmark_leaks.without_leaks(df, bench).collect()}
    assert {(1, "before,  after"), (2, None), (5, "a , "), (5, "short; "), (8, "short items")} <= rest
    assert len(rest) == len(texts)
    whole = benchmark_leaks.without_leaks(df, bench, whole=True)
    assert whole.columns == df.columns
    assert sorted(whole.toPandas()["doc_id"]) == [2, 3, 4, 8]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_leaks_of_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts, items = ([tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")]
    expected = plain_leaks(texts, items)
    assert found(benchmark_leaks.leaks(*tables)) == expected
    assert sum(r[2] > 0 for r in expected) > 1
