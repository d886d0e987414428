"""Metric batch parsing, the training chain and the seasonal baseline.

The whole-table checks compare the Spark jobs with a brute-force pandas version
written independently here (parsing with ``ast.literal_eval`` after the same
datetime rewrite, then plain loops over sorted arrays).
"""

from __future__ import annotations

import ast
import datetime as dt
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trafficlens.plans import metrics as M
from trafficlens.sources import metric_batches as mb

DT = re.compile(r"datetime\.datetime\(([0-9, ]+?)(?:, tzinfo=[A-Za-z_.]+\(\))?\)")


def brute_points(root: str) -> pd.DataFrame:
    t = pq.read_table(f"{root}/metric_batches.parquet").to_pandas()
    t = t.sort_values(["file_key", "written_at", "body"]).groupby("file_key").tail(1)
    rows = []
    for fk, body in zip(t.file_key, t.body):
        try:
            d = ast.literal_eval(DT.sub(lambda m: "(" + m.group(1) + ",)", body))
        except (SyntaxError, ValueError):
            continue
        if not isinstance(d, dict):
            continue
        for metric, m in d.items():
            for p in (m.get("Datapoints") or []) if isinstance(m, dict) else []:
                parts = list(p["Timestamp"]) + [0, 0]
                ts = dt.datetime(*parts[:5], parts[5])
                rows.append((fk, fk.split("/")[1], metric, ts, p.get("SampleCount")))
    return pd.DataFrame(rows, columns=["file_key", "service", "metric", "ts", "sample_count"])


def brute_prep(root: str) -> pd.DataFrame:
    pts = brute_points(root)
    pts = pts[pts.metric.isin(mb.RESPONSE_CODES) & pts.sample_count.notna()]
    out = []
    for service, g in pts.groupby("service"):
        raw = g.groupby("ts").sample_count.max()
        buckets = raw.groupby(raw.index.floor("5min")).sum()
        grid = pd.date_range(buckets.index.min(), buckets.index.max(), freq="5min")
        s = buckets.reindex(grid, fill_value=0.0).to_numpy(dtype=float)
        padded = np.concatenate([s, np.repeat(s[-1], 4)])
        sm = np.array([padded[i:i + 5].mean() for i in range(len(s))])
        f = pd.DataFrame({"service": service, "ts": grid, "value": sm})
        mask = (f.ts >= "2019-01-26 00:00") & (f.ts < "2019-01-31 08:55")
        f.loc[mask, "value"] *= 0.5
        f["split"] = np.where(f.ts <= "2019-01-28 00:00", "train", np.where(f.ts <= "2019-02-04 00:00", "test", None))
        out.append(f[f.split.notna()])
    return pd.concat(out, ignore_index=True)


def brute_band(prep: pd.DataFrame, width: float) -> pd.DataFrame:
    p = prep.copy()
    p["wk"] = p.ts.dt.weekday < 5
    p["h"] = p.ts.dt.hour
    p["m"] = p.ts.dt.minute
    train = p[p.split == "train"]
    rows = []
    for key, g in train.groupby(["service", "wk", "h", "m"]):
        e = g.value.mean()
        rows.append((*key, e, (g.value - e).abs().mean()))
    prof = pd.DataFrame(rows, columns=["service", "wk", "h", "m", "expected", "deviation"])
    test = p[p.split == "test"].merge(prof, on=["service", "wk", "h", "m"])
    gap = ((test.value - test.expected).abs() - width * test.deviation).round(9)
    return test[gap > 0]


def to_pd(df) -> pd.DataFrame:
    return df.toPandas()


def test_points_match_literal_parse(spark, sf01):
    got = to_pd(M.metric_points(spark, sf01).select("file_key", "metric", "ts", "sample_count"))
    exp = brute_points(sf01)
    assert len(got) == len(exp)
    key = ["file_key", "metric", "ts"]
    g = got.sort_values(key + ["sample_count"]).reset_index(drop=True)
    e = exp.sort_values(key + ["sample_count"]).reset_index(drop=True)
    assert (g.file_key == e.file_key).all() and (g.ts == e.ts).all()


def test_training_series_prep_matches_brute_force(spark, sf01):
    got = to_pd(M.training_series_prep(spark, sf01)).sort_values(["service", "ts"]).reset_index(drop=True)
    exp = brute_prep(sf01).sort_values(["service", "ts"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.ts.values == exp.ts.values).all()
    assert np.allclose(got.value.values, exp.value.values, rtol=1e-9)
    assert (got.split.values == exp.split.values).all()


@pytest.mark.parametrize("width,query", [(1.0, M.test_week_band_anomalies), (1.5, M.band_anomaly_report)])
def test_band_anomalies_match_brute_force(spark, sf01, width, query):
    got = to_pd(query(spark, sf01)).sort_values(["service", "ts"]).reset_index(drop=True)
    exp = brute_band(brute_prep(sf01), width).sort_values(["service", "ts"]).reset_index(drop=True)
    assert len(got) == len(exp) > 0
    assert (got.ts.values == exp.ts.values).all()
    assert np.allclose(got.expected.values, exp.expected.values)
    assert np.allclose(got.deviation.values, exp.deviation.values)


def test_unparseable_files_are_quarantined(spark):
    rows = [
        # made-up batch bodies for the test: one cut off, one empty, one '{}', one good with a zone-less time
        ("metrics/a/output/1/output.json", "{'m': {'Label': 'm', 'Datapoints': [{'Timestamp': datetime.datetime(", dt.datetime(2019, 1, 1)),
        ("metrics/a/output/2/output.json", "", dt.datetime(2019, 1, 1)),
        ("metrics/a/output/3/output.json", "{}", dt.datetime(2019, 1, 1)),
        ("metrics/a/output/4/output.json",
         "{'m': {'Label': 'x', 'Datapoints': [{'Timestamp': datetime.datetime(2019, 1, 1, 0, 35, 7), 'Sum': 4.0, 'Unit': 'None'}]},"
         " 'e': {'Label': 'e', 'Datapoints': []}}", dt.datetime(2019, 1, 1)),
        ("metrics/a/output/4/output.json", "{}", dt.datetime(2018, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "file_key string, body string, written_at timestamp")
    pts, quarantine = mb.batch_points(df)
    got = pts.collect()
    assert len(got) == 1
    assert got[0]["label"] == "x" and got[0]["sum"] == 4.0 and got[0]["sample_count"] is None
    assert got[0]["ts"] == dt.datetime(2019, 1, 1, 0, 35, 7)
    assert sorted(r.file_key for r in quarantine.collect()) == [
        "metrics/a/output/1/output.json", "metrics/a/output/2/output.json"]


def test_profile_and_forecast_shapes(spark, sf001):
    prof = M.seasonal_profile_training(spark, sf001)
    assert prof.select("freq").distinct().collect()[0][0] == "5min"
    n_services = prof.select("service").distinct().count()
    fc = M.seasonal_forecast(spark, sf001)
    assert fc.count() == 288 * n_services
    assert fc.agg(F.min("ts"), F.max("ts")).collect()[0] == (dt.datetime(2019, 2, 4, 0, 5), dt.datetime(2019, 2, 5))
    cov = M.future_covariates(spark, sf001)
    assert cov.count() == 2016 * n_services
