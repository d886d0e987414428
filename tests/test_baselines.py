"""Saved baselines forecast without being trained again, and only from what was known at their time."""

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.timefn import ts_lit
from trafficlens.operators import seasonal
from trafficlens.plans import baselines, metrics


@pytest.fixture(scope="module")
def series(spark, sf001):
    return metrics.training_series_prep(spark, sf001).select("service", "ts", "value").persist()


def test_each_monday_has_the_profile_of_all_points_before(series):
    found = seasonal.fit_weekly_profiles(series, ["service"]).persist()
    origins = sorted(str(r[0]) for r in found.select("origin").distinct().collect())
    assert origins == [f"2019-01-{d:02} 00:00:00" for d in (7, 14, 21, 28)]
    for origin in origins[::3]:
        plain = seasonal.fit_seasonal_profile(series.where(F.col("ts") <= ts_lit(origin)), ["service"]).toPandas()
        mine = found.where(F.col("origin") == ts_lit(origin)).drop("origin").toPandas()
        both = plain.merge(mine, on=["service", *seasonal.SLOT, "n_points", "freq"])
        assert len(both) == len(plain) == len(mine) > 0
        assert (both.expected_x - both.expected_y).abs().max() < 1e-6 and (both.deviation_x - both.deviation_y).abs().max() < 1e-6


def test_versions_in_force(spark, series, scratch):
    store = baselines.save_weekly_baselines(series, f"{scratch}/models")
    versions = store.versions(spark)
    assert len(versions) == 4
    second = store.as_of(spark, "2019-01-20 23:59:59")
    assert sorted(second.collect()) == sorted(store.table.read(spark, [versions[1]]).drop("version").collect())
    with pytest.raises(LookupError):
        store.as_of(spark, "2019-01-06 23:59:59")

    expected = seasonal.seasonal_forecast(second, "2019-01-15 00:01:00", "2019-01-15 01:00:00", "5min", keys=["service"])
    found = baselines.forecast(spark, store, "2019-01-15 00:01:00", "2019-01-15 01:00:00")
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 12

    # Saving one version again replaces it and leaves the others.
    store.save(second.limit(1).withColumn("expected", F.lit(-1.0)), "2019-01-14")
    assert store.versions(spark) == versions and store.as_of(spark, "2019-01-14").collect()[0].expected == -1
    assert store.as_of(spark, "2019-01-21").count() > 1


def test_later_points_change_no_earlier_report(spark, series, scratch):
    def report(rows, name):
        return {r.origin: tuple(r) for r in baselines.refresh_report(rows, baselines.save_weekly_baselines(rows, f"{scratch}/{name}")).collect()}

    whole, half = report(series, "whole"), report(series.where(F.col("ts") <= ts_lit("2019-01-21")), "half")
    assert len(half) == 2 and len(whole) == 4
    assert all(whole[origin][2] == row[2] and whole[origin][3] == pytest.approx(row[3]) for origin, row in half.items())
