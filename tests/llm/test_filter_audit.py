from itertools import permutations

import numpy as np

from trafficlens.llm import filter_audit


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1003, np.uint32)
    assert list(filter_audit.positional_counts(words)) == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
    assert not filter_audit.positional_counts(words[:0]).any()


def plain_audit(rows, labels):
    """Apply the filters one after the other to lists of documents."""
    first = {}
    for key, text, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    fails = {}
    for i, (key, text, _) in enumerate(rows):
        text = text or ""
        words = [w for w in text.replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        fails[i] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": key is not None and key > first[text],
        }
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if fails[i][letter]]
                left = [i for i in left if not fails[i][letter]]
                total[letter] += len(gone)
                failing = [i for i in mine if fails[i][letter]]
                marked = [sum(any(k == rows[i][0] and label[n] == 1 for k, *label in labels) for i in gone) for n in (0, 1)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(fails[i].values()) == 1 for i in failing), *marked]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(total[order[step - 1]])
    return out


def test_audit_with_odd_rows(spark):
    words = [f"w{i}" for i in range(240)]
    good = " ".join(words)
    texts = [good, good, good + " x", good.upper(), " ".join(words[:100]), None, "", " ".join(words[:50] * 5), good + " #1", "é" * 60 + " AB", "é" * 200 + " AB C", good, good + "\x85", "\x0b".join(words), good + " | " * 9]
    rows = [(i if i != 11 else None, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts)] + [(7, good, "a")]
    labels = [(0, 1, 0), (1, 1, 0), (1, 0, 1), (3, 0, 1), (8, 1, None), (99, 1, 1)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, n int, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(df, marks).collect()}
    assert found == plain_audit(rows, labels)
    assert filter_audit.audit(df.limit(0), marks).count() == 0


def test_audit_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.document_filter_audit(spark, sf001).collect()}
    assert found == plain_audit([tuple(r) for r in docs.collect()], [tuple(r) for r in labels.collect()])
