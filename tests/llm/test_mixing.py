import os
import re
from collections import defaultdict

import pytest

from trafficlens.llm import mixing


def expected_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > repeats * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: repeats * sizes[s] for s in over}


def check(rows, texts):
    sizes, by_source, taken = {}, defaultdict(int), defaultdict(int)
    for key, text, source in texts:
        sizes[key] = source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        by_source[source] += sizes[key][1]
    targets = expected_targets(by_source)
    assert sorted(r.doc_id for r in rows) == sorted(sizes)
    for r in rows:
        source, size = sizes[r.doc_id]
        assert (r.size, r.source_size) == (size, by_source[source])
        assert r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.5, source


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mix_of_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    rows = mixing.source_mix(spark, root).collect()
    check(rows, texts)
    assert sorted(rows) == sorted(mixing.source_mix(spark, root).collect())


def test_odd_sources(spark):
    texts = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, " \n", "z"), (5, "d " * 500, "big"), (6, "e f", None)]
    df = spark.createDataFrame([(*t, 1, "k") for t in texts], "doc_id long, text string, source string, size int, place string")
    check(mixing.mix(df).collect(), texts)
    assert mixing.mix(df.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix(df.where("doc_id in (2, 3)")).collect()] == [0, 0]
    repeated = mixing.mixed_rows(df)
    assert repeated.columns == df.columns and {r.doc_id for r in repeated.collect()} == {1, 5, 6}


def test_tiny_sources_beside_a_huge_one(spark):
    huge = spark.range(16).selectExpr("id", "repeat('d ', 1000000) AS text", "'huge' AS source")
    tiny = spark.createDataFrame([(100, "a b c", "few"), (101, "e f g h", "few"), (102, "i", "one")], "id long, text string, source string")
    rows = {r.id: r for r in mixing.mix(huge.union(tiny), "id").collect()}
    assert [rows[i].taken for i in (100, 101, 102)] == [9, 12, 3]
    assert sum(rows[i].taken for i in range(16)) == round(rows[0].target)
    copies = mixing.mixed_rows(huge.union(tiny), "id").where("id >= 100").groupBy("id").count()
    assert sorted(map(tuple, copies.collect())) == [(100, 3), (101, 3), (102, 3)]


def test_slots_take_turns(spark):
    targets = {1: 10_000_000.0, 2: 4_000_000.0, 3: 2_000_000.0, 4: 900.0, 5: 3.0}
    sources = spark.createDataFrame([(p, int(t), t) for p, t in targets.items()], "place int, source_size long, target double")
    shares = mixing.slot_shares(sources)
    slots = defaultdict(list)
    for r in mixing.schedule(shares).collect():
        slots[r.place].append((r.slot, r["rank"]))
    for rows in slots.values():
        assert [rank for _, rank in sorted(rows)] == list(range(len(rows)))
    big = {p: {slot for slot, _ in slots[p]} for p in (1, 2, 3)}
    every = sorted(set.union(*big.values()))
    assert every == list(range(1 << (len(every) - 1).bit_length())) == sorted(s for b in big.values() for s in b)
    # Every stretch of slots holds the sources in their shares.
    for start in range(0, len(every) - 64, 7):
        for place, share in ((1, 5 / 8), (2, 2 / 8), (3, 1 / 8)):
            assert abs(len(big[place] & set(range(start, start + 64))) - 64 * share) <= 4
    assert len(slots[4]) >= 256 and len(slots[5]) >= 256


def test_mixed_rows_with_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(None, "a b c", "x"), (None, "d e", "x"), (1, "f", "x"), (1, "g h", "x")], "doc_id long, text string, source string")
    assert sorted(r.text for r in mixing.mixed_rows(df).collect()) == ["a b c", "d e", "f", "g h"]
