"""Streamed forests and forecasts: every record counts, however the input is split."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from trafficlens.operators import forest
from trafficlens.streaming.forest import FEATURES, SourceForest


def minutes(n):
    start = dt.datetime(2019, 1, 1)
    times = [start + dt.timedelta(minutes=i) for i in range(n)]
    rows = pd.DataFrame({"dateminute": [int(t.strftime("%Y%m%d%H%M")) for t in times], "arrival_at": times, "record_id": [f"{i:05}" for i in range(n)]})
    rows["number_of_requests"] = np.random.default_rng(1).integers(0, 50, n)
    rows["weekday_id"] = 1
    assert set(FEATURES) <= set(rows.columns)
    return rows


def test_forest_scores_from_the_third_record_and_never_twice():
    rows = minutes(40)
    whole = SourceForest("a", 10, 16, len(FEATURES), 1e5, 16, 0).process(rows)
    assert [r["score"] is None for r in whole] == [True, True] + [False] * 38
    state, parts = SourceForest("a", 10, 16, len(FEATURES), 1e5, 16, 0), []
    for i in range(0, 40, 7):
        parts += state.process(rows[i : i + 7])
    assert [r["score"] for r in parts] == [r["score"] for r in whole]
    # A minute sent again much later is known.
    late = minutes(1).assign(arrival_at=dt.datetime(2020, 1, 1), record_id="late")
    assert state.process(late) == []


def test_records_offered_together_fill_the_reservoirs_like_single_ones():
    points = np.random.default_rng(2).random((100, len(FEATURES)))
    together, single = (SourceForest("a", 10, 16, len(FEATURES), 50.0, 16, 0) for _ in range(2))
    for i in range(0, 100, 40):
        together.offer(points[i : i + 40])
    for point in points:
        single.offer(point[None])
    assert together.counter == single.counter == 100
    for tree in range(10):
        kept = [sorted(zip(f.keys[tree], map(tuple, f.points[tree]))) for f in (together, single)]
        assert kept[0] == kept[1] and len(set(kept[0])) == 16
        assert {point for _, point in kept[0]} <= set(map(tuple, points))


def test_forest_of_neighbouring_floats():
    points = np.array([[0.1], [np.nextafter(0.1, 1)]])
    for seed in range(50):
        assert forest.build_forest([points], np.random.default_rng(seed))
