"""Small hand-worked cases for the series, seasonal, detection and parsing operators."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.functions import timefn
from trafficlens.operators import detect, seasonal, series
from trafficlens.plans import metrics as M
from trafficlens.sources import buckets, flow_logs, records

T0 = dt.datetime(2024, 1, 1)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def frame(spark, rows, schema="ts timestamp, value double"):
    return spark.createDataFrame(rows, schema)


def test_collapse_max_and_sum(spark):
    df = frame(spark, [(ts(0), 100.0), (ts(0), 100.0), (ts(0), 1.0)])
    assert series.collapse_max(df).collect()[0]["value"] == 100.0
    assert series.collapse_sum(df).collect()[0]["value"] == 201.0


def test_resample_fills_empty_buckets_with_zero(spark):
    df = frame(spark, [(ts(1), 1.0), (ts(4), 2.0), (ts(15), 4.0)])
    got = [(r.ts, r.value) for r in series.resample_sum(df, "5min").orderBy("ts").collect()]
    assert got == [(ts(0), 3.0), (ts(5), 0.0), (ts(10), 0.0), (ts(15), 4.0)]


@pytest.mark.parametrize("direction,expected", [
    ("forward", [30, 40, 48, 54, 58, 60]),
    ("backward", [10, 12, 16, 22, 30, 40]),
])
def test_smoothing_directions(spark, direction, expected):
    df = frame(spark, [(ts(5 * i), float(v)) for i, v in enumerate([10, 20, 30, 40, 50, 60])])
    got = [r.value for r in series.smooth(df, 5, direction).orderBy("ts").collect()]
    assert np.allclose(got, expected)


def test_profile_mad_and_std(spark):
    df = frame(spark, [(ts(7 * 1440 * i), float(v)) for i, v in enumerate([10, 20, 60])])
    mad = seasonal.fit_seasonal_profile(df).collect()[0]
    std = seasonal.fit_seasonal_profile(df, deviation="std").collect()[0]
    assert mad.expected == 30 and mad.deviation == 20 and mad.n_points == 3
    assert std.deviation == pytest.approx(26.457513, abs=1e-6)
    one = seasonal.fit_seasonal_profile(frame(spark, [(ts(0), 5.0)]))
    assert one.collect()[0].deviation == 0
    assert seasonal.fit_seasonal_profile(frame(spark, [(ts(0), 5.0)]), deviation="std").collect()[0].deviation is None


def test_band_flags_strictly_outside(spark):
    profile = seasonal.fit_seasonal_profile(frame(spark, [(ts(7 * 1440 * i), float(v)) for i, v in
                                                          enumerate([10, 20, 60])]))
    pts = frame(spark, [(ts(7 * 1440 * (10 + i)), float(v)) for i, v in enumerate([9, 10, 50, 51])])
    flagged = sorted(r.value for r in seasonal.band_anomalies(pts, profile).collect())
    assert flagged == [9.0, 51.0]


def test_nearest_snap_ties_to_later(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 2, 29),), (dt.datetime(2024, 1, 1, 0, 2, 30),)], "ts timestamp")
    got = [r.g for r in df.select(timefn.snap_nearest(F.col("ts"), "5min").alias("g")).orderBy("ts").collect()]
    assert got == [ts(0), ts(5)]


def test_seasonal_forecast_bounds(spark):
    profile = seasonal.fit_seasonal_profile(frame(spark, [(ts(0), 1.0)]))
    got = seasonal.seasonal_forecast(profile, ts(1), ts(14)).orderBy("ts").collect()
    assert [r.ts for r in got] == [ts(5), ts(10)]
    assert seasonal.seasonal_forecast(profile, ts(1), ts(4)).count() == 0
    assert seasonal.seasonal_forecast(profile, ts(10), ts(0)).count() == 0


def test_horizon_forecast_rows(spark):
    profile = seasonal.fit_seasonal_profile(frame(spark, [(ts(0), 1.0)]))
    on_grid = seasonal.horizon_forecast(frame(spark, [(ts(12 * 60), 1.0)]), profile)
    off_grid = seasonal.horizon_forecast(frame(spark, [(ts(12 * 60 + 2), 1.0)]), profile)
    assert on_grid.count() == 37 and off_grid.count() == 36


def test_sigma_cutoffs(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(10)] + [(10, 12.0)], "id int, score double")
    pop = detect.sigma_anomalies(df).collect()
    samp = detect.sigma_anomalies(df, ddof=1).collect()
    assert [r.id for r in pop] == [10] and pop[0].cutoff == pytest.approx(11.486833, abs=1e-6)
    assert samp[0].cutoff == pytest.approx(11.949874, abs=1e-6)
    nine = spark.createDataFrame([(i, 1.0) for i in range(9)] + [(9, 12.0)], "id int, score double")
    assert detect.sigma_anomalies(nine).count() == 0


def test_latest_anomaly_ties_nulls_and_hot_group(spark):
    rows = [
        ("a", "r3", 202001010005, 2.0), ("a", "r2", 202001010005, 2.0), ("a", "r1", 202001010005, 1.0),
        ("a", "r0", None, 9.0), ("b", "r5", None, 3.0), ("b", None, None, 3.0),
        ("c", "r9", 202001010001, 5.0), ("c", "r8", 202001010002, 4.0),
    ]
    # One group holds most rows, spread over many input partitions.
    rows += [("hot", f"h{i:04d}", 202001010000 + i % 50, float(i % 7)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, id string, dm bigint, score double").repartition(16)
    df = df.withColumn("ts", timefn.dateminute_ts(F.col("dm")))
    got = {r.key: (r.id, r.score) for r in detect.latest_anomaly(df, keys=["key"], order="dm").collect()}

    def brute(group):
        present = [r for r in group if r[2] is not None] or group
        top_dm = max((r[2] for r in present), default=None) if present[0][2] is not None else None
        tied = [r for r in present if r[2] == top_dm]
        top_score = max(r[3] for r in tied)
        ids = [r[1] for r in tied if r[3] == top_score]
        return (None if None in ids else min(ids), top_score)

    want = {k: brute([r for r in rows if r[0] == k]) for k in {r[0] for r in rows}}
    assert got == want
    assert got["a"] == ("r2", 2.0) and got["b"] == (None, 3.0) and got["hot"] == ("h0349", 6.0)


def test_rank_within_matches_a_full_sort(spark):
    odd = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, -3.5, 1e300, 0.25, 0.25]
    rows = [("b1", f"r{i:03d}", odd[i % len(odd)]) for i in range(40)]
    # One bucket holds most rows and many tied scores, spread over many input partitions.
    rows += [("hot", f"h{i:05d}", (i % 97) / 7.0 if i % 13 else None) for i in range(5000)]
    rows += [("one", "x", 1.0)]
    df = spark.createDataFrame(rows, "bucket string, id string, score double").repartition(16)
    got = {(r.bucket, r.id): r.score_rank for r in detect.rank_within(df, "bucket").collect()}

    def sort_key(r):
        s = r[2]
        # Descending score with nulls last; NaN is the largest value; ties by id.
        rank_s = (1, 0, 0.0) if s is None else (0, 0, 0.0) if s != s else (0, 1, -s)
        return (rank_s, r[1])

    want = {}
    for b in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == b), key=sort_key), start=1):
            want[(b, r[1])] = i
    assert got == want


def test_split_by_fraction_positions(spark):
    df = frame(spark, [(ts(5 * i), float(i)) for i in range(10)])
    got = series.split_by_fraction(df, 0.8, skip=2, gap=1).orderBy("ts").collect()
    assert [r.position for r in got if r.split == "train"] == [2, 3, 4, 5, 6, 7]
    assert [r.position for r in got if r.split == "test"] == [9]


def test_reference_week_lookup(spark):
    probes = spark.createDataFrame([("s", dt.datetime(2024, 1, 24, 12, 0))], "service string, probe_ts timestamp")
    hist = spark.createDataFrame(
        [("s", dt.datetime(2024, 1, 10, 11, 40) + dt.timedelta(minutes=5 * i), float(i)) for i in range(8)],
        "service string, history_ts timestamp, value double")
    got = M.reference_week_lookup(probes, hist, "2024-01-08 00:00:00").orderBy("history_ts").collect()
    assert [r.history_ts for r in got] == [dt.datetime(2024, 1, 10, 11, 50), dt.datetime(2024, 1, 10, 11, 55)]


def test_minute_key_and_dateminute(spark):
    df = spark.createDataFrame([(1704067259,)], "s long")
    row = df.select(timefn.minute_key(F.col("s")).alias("k")).select(
        "k", timefn.dateminute(F.col("k")).alias("d")).collect()[0]
    assert row.k == "2024-01-01_00-00" and row.d == 202401010000


def test_nodata_rule_is_per_file(spark):
    header = "version account-id interface-id srcaddr dstaddr srcport dstport protocol packets bytes start end action log-status"
    rec = "2 000000000000 if-1 192.0.2.1 192.0.2.9 40000 443 6 3 180 1704067259 1704067319 ACCEPT OK"
    nod = "2 000000000000 if-1 - - - - - - - 1704067260 1704067320 - NODATA"
    rows = [("a", 0, header), ("a", 1, nod), ("a", 2, rec),
            ("b", 0, header), ("b", 1, rec), ("b", 2, nod),
            # made-up damaged lines for the test: bad start, truncated line, header-only file
            ("b", 3, "2 0 if-1 - - - - - - - 1.5463e9 1 - OK"), ("b", 4, "2 0 if"), ("c", 0, header)]
    lines = spark.createDataFrame(rows, "file_key string, line_no int, line string").withColumn(
        "landed_at", F.current_timestamp())
    from trafficlens.plans.flows import count_per_minute

    counts, quarantine = count_per_minute(lines)
    assert sum(r.n for r in counts.collect()) == 2
    assert quarantine.count() == 2


def test_decode_gzip_zlib_and_corrupt(spark):
    payload = json.dumps({"dateminute": "201901010000", "numberOfRequests": "5"}).encode()
    gz = base64.b64encode(gzip.compress(payload)).decode()
    zl = base64.b64encode(zlib.compress(payload)).decode()
    wrapped = "\n".join(gz[i:i + 76] for i in range(0, len(gz), 76))
    # made-up corrupted payloads for the test: cut in half, plain text, not base64
    bad = [gz[: len(gz) // 2], base64.b64encode(payload).decode(), "%%% not base64"]
    rows = [(str(i), "b", "p", d) for i, d in enumerate([gz, zl, wrapped] + bad)]
    df = spark.createDataFrame(rows, "record_id string, batch_id string, partition_key string, data string") \
        .withColumn("arrival_at", F.current_timestamp())
    got = {r.record_id: r for r in records.decode_compressed_records(df).collect()}
    assert [got[str(i)].result for i in range(6)] == ["Ok", "Ok", "Ok", "ProcessingFailed", "ProcessingFailed",
                                                      "ProcessingFailed"]
    assert got["0"].text == payload.decode() and "\n" not in got["2"].data_out
    assert got["3"].data_out == rows[3][3] and got["3"].text is None


def test_bucket_line_counts_and_keys(spark):
    rows = [("s/streamed2024/01/01/09-10.bucket", "a\nb\n"), ("s/streamed2024/01/01/09-20.bucket", "a\nb"),
            ("s/streamed2024/01/01/09-30.bucket", ""), ("s/streamed2024/1/01/09-40.bucket", "a"),
            ("s/streamed2024/01/01/09-50.bucket.tmp", "a"), ("s/_SUCCESS", "")]
    df = spark.createDataFrame(rows, "object_key string, body string")
    counts, quarantine = buckets.count_per_file(df)
    got = {r.object_key: r.n_requests for r in counts.collect()}
    assert list(got.values()) == [2, 2, 0]
    assert [r.object_key for r in quarantine.collect()] == ["s/streamed2024/1/01/09-40.bucket"]


def test_flow_field_parsing(spark):
    df = spark.createDataFrame([("f", 1, "  2  0\tif-1 a b 1 2 6 3 180 1704067259 1704067319 ACCEPT OK  ")],
                               "file_key string, line_no int, line string")
    rec = flow_logs.typed_records(df).collect()[0]
    assert rec.valid and rec.start_time == dt.datetime(2024, 1, 1, 0, 0, 59) and rec.interface_id == "if-1" and rec.log_status == "OK"
