"""Incidents of many series against a count over every pair of them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from trafficlens.operators import incidents

T0 = dt.datetime(2019, 1, 1)


def test_random_incidents(spark):
    rng = random.Random(3)
    points = {(f"s{s}", at): rng.choice((-1.0, 1.0, 2.0)) for s in range(12) for at in range(60) if rng.random() < 0.45}
    rows = [(s, T0 + dt.timedelta(minutes=5 * at), v, 0.0, "high" if v > 0 else "low") for (s, at), v in points.items()]
    flagged = spark.createDataFrame(rows, "service string, ts timestamp, value double, expected double, direction string")
    found = incidents.count_overlaps(incidents.join_neighbours(flagged).persist()).collect()

    covered = {(r.service, r.direction): set() for r in found}
    for r in found:
        times = {r.start_ts + dt.timedelta(minutes=5 * i) for i in range(r.n_points)}
        assert max(times) == r.end_ts and not times & covered[r.service, r.direction]
        covered[r.service, r.direction] |= times
        values = {t: v for s, t, v, _, d in rows if s == r.service and d == r.direction and t in times}
        assert len(values) == r.n_points and sum(values.values()) == r.excess
        assert (r.peak_ts, r.peak_value) == min(values.items(), key=lambda p: (-abs(p[1]), p[0]))
        assert not {r.start_ts - dt.timedelta(minutes=5), r.end_ts + dt.timedelta(minutes=5)} & {t for s, t, _, _, d in rows if (s, d) == (r.service, r.direction)}
        together = {o.service for o in found if o.direction == r.direction and o.start_ts <= r.end_ts and o.end_ts >= r.start_ts}
        assert r.n_services == len(together)
    assert sum(map(len, covered.values())) == len(rows)
    assert max(r.n_services for r in found) > 5 and incidents.count_overlaps(incidents.join_neighbours(flagged.where(F.lit(False)))).count() == 0
