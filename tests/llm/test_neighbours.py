import os

import numpy as np
import pytest

from trafficlens.llm import neighbours


def expected(rows, queries, k=5):
    """Compare every query with every row."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in queries:
        if q in good:
            near = sorted((-(good[q] @ v) / np.sqrt(good[q] @ good[q]) / np.sqrt(v @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out |= {(q, rank, i) for rank, (_, i) in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recall_on_embeddings(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    found = {(r.query_id, r.rank, r.vec_id) for r in neighbours.embedding_neighbours(spark, root).collect()}
    best = expected(rows, [i for i, _ in rows if i % 50 == 0])
    assert len(found) == len(best) and len(found & best) >= 0.99 * len(best)


def test_odd_rows(spark):
    rng = np.random.default_rng(0)
    same = [0.5, 0.25, -0.5]
    rows = [(0, same), (1, None), (2, []), (3, [0.0] * 3), (4, [1.0, None, 2.0]), (5, [float("nan"), 1.0, 1.0]), (6, [1.0, 2.0]), (50, [2.0, 1.0])]
    rows += [(i, same) for i in range(100, 140)] + [(i, rng.standard_normal(3).tolist()) for i in range(140, 160)]
    df = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "vec_id long, embedding array<double>, score double, ids string")
    found = neighbours.nearest(df.union(df).coalesce(1), df.where("vec_id % 50 = 0")).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == expected(rows, [0, 50, 100, 150])
    assert len(found) == 16 and neighbours.nearest(df.limit(0), df).count() == 0 == neighbours.nearest(df, df.limit(0)).count()


def test_queries_are_not_broadcast(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id < 2"), 1)
    assert found.count() == 2
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
