"""Properties of the model operators on small series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trafficlens.operators import forest

T0 = dt.datetime(2024, 1, 1)


def series_df(spark, values, key="s", step_minutes=5):
    rows = [(key, T0 + dt.timedelta(minutes=step_minutes * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "service string, ts timestamp, value double")


@pytest.mark.parametrize("partitions", [1, 7])
def test_forest_ranks_planted_spike_and_dip_first(spark, partitions):
    rng = np.random.default_rng(11)
    vals = rng.normal(100, 5, 3000)
    vals[700], vals[2100] = 400.0, 0.0
    df = series_df(spark, vals, step_minutes=1).select(
        F.col("ts").alias("id"), F.array(F.col("value")).alias("features")).repartition(partitions)
    model = forest.fit_cut_forest(df, trees=30, sample_size=128, seed=1)
    assert model.count() == 30 and model.agg(F.max("n_points")).collect()[0][0] == 128
    scored = forest.score_cut_forest(df, model, buckets=4).orderBy(F.desc("score")).limit(2).collect()
    top = {r.features[0] for r in scored}
    assert top == {400.0, 0.0}


def test_forest_scores_do_not_depend_on_bucketing(spark):
    rng = np.random.default_rng(5)
    # one hot series, one small series and a null key; ids repeat across series
    rows = [("hot", i, [float(v)]) for i, v in enumerate(rng.normal(50, 3, 1200))]
    rows += [("cold", i, [float(v)]) for i, v in enumerate(rng.normal(10, 1, 40))]
    rows += [(None, i, [float(v)]) for i, v in enumerate(rng.normal(0, 1, 30))] + [(None, 30, [9.0])]
    df = spark.createDataFrame(rows, "src string, id long, features array<double>")
    model = forest.fit_cut_forest(df, keys=["src"], trees=10, sample_size=32, seed=3)
    one = forest.score_cut_forest(df, model, keys=["src"], buckets=1).toPandas()
    many = forest.score_cut_forest(df, model, keys=["src"], buckets=2, rows_per_bucket=100).toPandas()
    assert len(one) == len(many) == len(rows)
    key = ["src", "id"]
    one = one.fillna({"src": "~"}).sort_values(key).reset_index(drop=True)
    many = many.fillna({"src": "~"}).sort_values(key).reset_index(drop=True)
    assert np.allclose(one.score, many.score) and one.score.notna().all()
    nb = forest._with_series_counts(df, df, ["src"], False).groupBy("src").agg(
        F.max(forest._bucket_count(F.col("_n"), 2, 100)).alias("nb")).collect()
    assert {r.src: r.nb for r in nb} == {"hot": 12, "cold": 2, None: 2}


def test_forest_explanations_sum_to_score(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(a), float(b)]) for i, (a, b) in enumerate(rng.normal(size=(400, 2)))] + [(400, [0.0, 30.0])]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    model = forest.fit_cut_forest(df, trees=20, sample_size=64)
    got = forest.score_cut_forest(df, model, attribution=True, feature_names=["a", "b"]).toPandas()
    sums = got.explanation.map(lambda e: sum(x["contribution"] for x in e))
    assert np.allclose(sums, got.score)
    spike = got[got.id == 400].iloc[0]
    b = [x for x in spike.explanation if x["feature"] == "b"][0]
    assert b["direction"] == "high" and b["contribution"] > 0.9 * spike.score


def test_levelwise_forest_builds_valid_trees():
    rng = np.random.default_rng(8)
    samples = [rng.normal(size=(int(m), 3)) for m in rng.integers(1, 200, 25)]
    samples.append(np.ones((5, 3)))  # all points equal: a single leaf holding five
    trees = forest.build_forest(samples, np.random.default_rng(0))
    for tree, pts in zip(trees, samples):
        assert tree.mass[0] == len(pts)
        assert np.allclose(tree.lo[0], pts.min(axis=0)) and np.allclose(tree.hi[0], pts.max(axis=0))
        inner = tree.dim >= 0
        assert np.all(tree.mass[inner] == tree.mass[tree.left[inner]] + tree.mass[tree.right[inner]])
        left_hi = tree.hi[tree.left[inner], tree.dim[inner]]
        right_lo = tree.lo[tree.right[inner], tree.dim[inner]]
        assert np.all(left_hi <= tree.cut[inner]) and np.all(right_lo > tree.cut[inner])
        assert np.allclose(tree.lo[~inner], tree.hi[~inner])
    assert trees[-1].size == 1 and trees[-1].mass[0] == 5


def test_stacked_trees_score_as_single_ones():
    rng = np.random.default_rng(4)
    samples = [rng.integers(0, 20, (n, 3)).astype(float) for n in (1, 2, 40, 64)]
    x = rng.integers(-5, 25, (30, 3)).astype(float)
    stacked, _ = forest.build_stacked(samples, np.random.default_rng(0))
    found = forest.score_stacked(stacked, np.arange(len(samples)), x, attribution=True)
    single = forest.score_forest(forest.build_forest(samples, np.random.default_rng(0)), x, attribution=True)
    assert all(np.array_equal(a, b) for a, b in zip(found, single))
