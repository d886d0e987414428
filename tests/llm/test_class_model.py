import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from trafficlens.llm import class_model


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def likelihood(pairs, of, classes):
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return h(table) - h(table.sum(0)) - h(table.sum(1))


def test_no_single_move_improves_the_exchange():
    rng = np.random.default_rng(0)
    of = rng.integers(0, 4, 40)
    pairs = np.where((of[:, None] + 1) % 4 == of, rng.integers(5, 50, (40, 40)), rng.integers(0, 3, (40, 40))).astype(float)
    found = class_model.exchange(pairs, 4, 50)
    best = likelihood(pairs, found, 4)
    assert best > likelihood(pairs, np.arange(40) % 4, 4)
    for i in range(40):
        for k in range(4):
            moved = found.copy()
            moved[i] = k
            assert likelihood(pairs, moved, 4) <= best + 1e-5


@pytest.mark.parametrize("counted", [1 << 18, 1500])
def test_scores_of_documents(spark, monkeypatch, counted):
    monkeypatch.setattr(class_model, "COUNTED_WORDS", counted)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd" if counted == 1500 else "sf0.01")
    texts = {r.doc_id: words_of(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    counts = Counter(w for k, t in texts.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = class_model.document_likelihood(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in words))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_equal_the_sum_over_words(spark):
    texts = ["a b a c", "b a", "c c d", None, "e f"] * 3
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_model.train(df)
    assert (10**model.follows).sum(1) == pytest.approx(1)
    of = lambda word: int(model.classes[class_model.slots_of([(word or "").encode()])[0]])
    counts = Counter(w for t in texts for w in words_of(t))
    sizes = Counter({0: 0})
    for word, n in counts.items():
        sizes[of(word)] += n + 1
    emits = lambda word: log10((counts[word] + 1) / (sizes[of(word)] + 1))
    new = spark.createDataFrame([(1, "a b d"), (2, "unseen a"), (3, None)], "doc_id long, text string")
    for row in class_model.score(new, model).collect():
        words = words_of({1: "a b d", 2: "unseen a", 3: None}[row.doc_id])
        assert row.score == pytest.approx(sum(model.follows[of(a), of(b)] + emits(b) for a, b in zip([None, *words], words)))


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up sentences: names and verbs alternate, and most of them are rare.
    monkeypatch.setattr(class_model, "WORDS", 12)
    rng = np.random.default_rng(2)
    pick = lambda kind: f"{kind}{min(int(rng.pareto(0.7)), 60)}"
    texts = [" ".join(f"the {pick('name')} {pick('verb')} slowly" for _ in range(20)) for _ in range(200)]
    model = class_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    seen = Counter(w for t in texts for w in t.split())
    of = {w: int(model.classes[class_model.slots_of([w.encode()])[0]]) for w in seen if w[:4] in ("name", "verb")}
    names, verbs = ({c for w, c in of.items() if w.startswith(kind)} for kind in ("name", "verb"))
    assert len(of) > 60 and not names & verbs


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, " \n", 5), (4, "new " * 50000, 5)], "doc_id long, text string, row int")
    for model in (class_model.train(df), class_model.train(df.limit(0))):
        rows = class_model.score(df, model).collect()
        assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 50001] and all(r.score < 0 or r.n_tokens == 1 for r in rows)
    assert class_model.score(df.limit(0), model).count() == 0
