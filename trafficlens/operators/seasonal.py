"""Seasonal mean +/- deviation baseline: fit, lookup, band test and grid forecasts.

The profile of a series has one row per slot ``(is_weekday, hour, minute)`` --
two day types, not seven -- with the slot mean ``expected`` and a ``deviation``
that is, by default, the mean absolute deviation about that mean. A profile is at
most 576 rows per series at five minutes, but it grows with the number of series,
so joins against it are left to the planner: adaptive execution turns them into
broadcast joins at run time when the measured size is under the broadcast
threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import timefn
from trafficlens.operators.series import _keys

SLOT = ["is_weekday", "hour", "minute"]


def with_slot(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the seasonal slot of ``ts``: weekday flag (Monday to Friday), hour, minute."""
    t = F.col(ts)
    return (
        df.withColumn("is_weekday", timefn.is_weekday(t))
        .withColumn("hour", F.hour(t))
        .withColumn("minute", F.minute(t))
    )


def fit_seasonal_profile(series: DataFrame, keys=(), ts: str = "ts", value: str = "value",
                         freq: str | None = "5min", deviation: str = "mad") -> DataFrame:
    """Fit the slot profile.

    ``deviation='mad'``: mean of ``|value - expected|`` (a one-point slot gives 0).
    ``deviation='std'``: sample standard deviation (a one-point slot gives null).
    The mean is computed by a window over the same partitioning as the final
    aggregate, so the two passes share one shuffle.
    """
    k = _keys(keys)
    slotted = with_slot(series, ts)
    group = [*k, *SLOT]
    v = F.col(value).cast("double")
    if deviation == "mad":
        mean_over_slot = F.avg(v).over(Window.partitionBy(*group))
        prof = slotted.withColumn("_m", mean_over_slot).groupBy(*group).agg(
            F.count(v).alias("n_points"),
            F.avg(v).alias("expected"),
            F.avg(F.abs(v - F.col("_m"))).alias("deviation"),
        )
    elif deviation == "std":
        prof = slotted.groupBy(*group).agg(
            F.count(v).alias("n_points"), F.avg(v).alias("expected"), F.stddev_samp(v).alias("deviation")
        )
    else:
        raise ValueError("deviation must be 'mad' or 'std'")
    prof = prof.withColumn("hour", F.col("hour").cast("int")).withColumn("minute", F.col("minute").cast("int"))
    if freq is not None:
        prof = prof.withColumn("freq", F.lit(freq))
    return prof


def fit_weekly_profiles(series: DataFrame, keys, ts: str = "ts", value: str = "value", freq: str = "5min") -> DataFrame:
    """The slot profile that each Monday's training gives: ``origin`` and the columns of ``fit_seasonal_profile``.

    A series is trained at every Monday 00:00 between its first and its last time, on all points up to
    then. The points of a slot, at most one a day, are gathered once and each Monday takes its part of them.
    """
    k = _keys(keys)
    days = F.sequence(F.date_trunc("day", "first"), F.date_trunc("day", "last"), F.expr("interval 1 day"))
    mondays = F.filter(days, lambda d: (F.weekday(d) == 0) & (d > F.col("first")) & (d < F.col("last")))
    spans = series.groupBy(*k).agg(F.min(ts).alias("first"), F.max(ts).alias("last")).select(*k, mondays.alias("_origins"))
    point = F.struct(F.col(ts).alias("ts"), F.col(value).cast("double").alias("value"))
    slots = with_slot(series, ts).groupBy(*k, *SLOT).agg(F.sort_array(F.collect_list(point)).alias("_points"))
    fits = slots.join(spans, k).select(*k, *SLOT, "_points", F.explode("_origins").alias("origin"))
    known = F.transform(F.filter("_points", lambda p: p["ts"] <= F.col("origin")), lambda p: p["value"])
    fits = fits.select("origin", *k, *SLOT, F.filter(known, lambda v: v.isNotNull()).alias("_values")).where(F.size("_values") > 0)

    def mean(values):
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)

    fits = fits.withColumn("expected", mean(F.col("_values")))
    gaps = F.transform("_values", lambda v: F.abs(v - F.col("expected")))
    return fits.select("origin", *k, *SLOT, F.size("_values").cast("bigint").alias("n_points"), "expected", mean(gaps).alias("deviation"), F.lit(freq).alias("freq"))


def lookup_profile(df: DataFrame, profile: DataFrame, keys=(), ts: str = "ts", how: str = "left") -> DataFrame:
    """Attach ``expected`` and ``deviation`` of the slot of ``ts`` (null for an unseen slot)."""
    k = _keys(keys)
    prof = profile.select(*k, *SLOT, "expected", "deviation")
    return with_slot(df, ts).join(prof, on=[*k, *SLOT], how=how).drop(*SLOT)


def band_flag(value: str = "value", width: float = 1.0):
    """True when ``|value - expected|`` exceeds ``width * deviation`` after rounding to 9 places,
    so points exactly on the band edge are not flagged; null expectation is never flagged."""
    gap = F.abs(F.col(value) - F.col("expected")) - F.lit(width) * F.col("deviation")
    return F.coalesce(F.round(gap, 9) > 0, F.lit(False))


def band_anomalies(series: DataFrame, profile: DataFrame, width: float = 1.0, keys=(), ts: str = "ts",
                   value: str = "value", snap: str | None = None, freq="5min",
                   direction: bool = True) -> DataFrame:
    """Points strictly outside ``expected +/- width * deviation`` of their slot.

    ``snap='nearest'`` matches each point with the slot of its nearest grid time
    (halfway goes to the later one), for observations that are off the grid.
    """
    k = _keys(keys)
    if snap == "nearest":
        keyed = series.withColumn("_grid", timefn.snap_nearest(F.col(ts), freq))
        looked = lookup_profile(keyed, profile, keys=k, ts="_grid", how="inner").drop("_grid")
    elif snap is None:
        looked = lookup_profile(series, profile, keys=k, ts=ts, how="inner")
    else:
        raise ValueError("snap must be None or 'nearest'")
    flagged = looked.where(band_flag(value, width))
    if direction:
        flagged = flagged.withColumn(
            "direction", F.when(F.col(value) > F.col("expected"), F.lit("high")).otherwise(F.lit("low"))
        )
    return flagged


def train_test_band(series: DataFrame, width: float = 1.0, keys=(), ts: str = "ts", value: str = "value",
                    split: str = "split", train: str = "train", test: str = "test",
                    direction: bool = True) -> DataFrame:
    """Fit the slot profile on the ``train`` rows and band-test the ``test`` rows in one pass.

    Equivalent to ``fit_seasonal_profile`` on the train rows followed by
    ``band_anomalies`` on the test rows, but computed with windows over
    ``(keys, slot)``: one shuffle, and the upstream plan runs once instead of once
    per branch. Returns the flagged test rows with ``expected`` and ``deviation``.
    """
    k = _keys(keys)
    slot_w = Window.partitionBy(*k, *SLOT)
    v = F.col(value).cast("double")
    is_train = F.col(split) == F.lit(train)
    slotted = with_slot(series, ts)
    fitted = slotted.withColumn("expected", F.avg(F.when(is_train, v)).over(slot_w)).withColumn(
        "deviation", F.avg(F.when(is_train, F.abs(v - F.col("expected")))).over(slot_w)
    )
    flagged = fitted.where((F.col(split) == F.lit(test)) & band_flag(value, width)).drop(*SLOT)
    if direction:
        flagged = flagged.withColumn(
            "direction", F.when(F.col(value) > F.col("expected"), F.lit("high")).otherwise(F.lit("low"))
        )
    return flagged


def grid_times(bounds: DataFrame, start_col: str, end_col: str, freq, step: int = 1, ts: str = "ts") -> DataFrame:
    """Every ``step``-th grid time from ``ceil(start)`` to ``floor(end)``, both inclusive.

    ``bounds`` holds one row per request; an end before the start gives no rows
    (``sequence`` is only evaluated when the bounds are ordered).
    """
    if step < 1:
        raise ValueError("step must be >= 1")
    f = timefn.freq_micros(freq)
    lo = F.unix_micros(timefn.snap_ceil(F.col(start_col), freq))
    hi = F.unix_micros(timefn.snap_floor(F.col(end_col), freq))
    seq = F.when(
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (lo <= hi),
        F.sequence(lo, hi, F.lit(f * step)),
    ).otherwise(F.array().cast("array<bigint>"))
    others = [c for c in bounds.columns if c not in (start_col, end_col)]
    return bounds.select(*others, F.explode(seq).alias("_us")).select(
        *others, F.timestamp_micros("_us").alias(ts)
    )


def seasonal_forecast(profile: DataFrame, start, end, freq="5min", step: int = 1, keys=()) -> DataFrame:
    """Expected value and deviation for every series of ``profile`` at each grid time of
    ``[start, end]``. Missing bounds are an error; ``end < start`` gives no rows."""
    if start is None or end is None:
        raise ValueError("seasonal_forecast needs both start and end")
    k = _keys(keys)
    series_ids = profile.select(*k).distinct() if k else profile.sparkSession.range(1).select()
    bounds = series_ids.select(
        *k, timefn.ts_lit(start).alias("_start"), timefn.ts_lit(end).alias("_end")
    )
    grid = grid_times(bounds, "_start", "_end", freq, step)
    return lookup_profile(grid, profile, keys=k, ts="ts", how="left")


def horizon_forecast(series: DataFrame, profile: DataFrame, horizon="3h", freq="5min", keys=(),
                     ts: str = "ts") -> DataFrame:
    """Forecast from the last observation ``L`` of each series to ``L + horizon``
    (grid times ``ceil(L)`` .. ``floor(L + horizon)``), with lower and upper band."""
    k = _keys(keys)
    h = timefn.freq_micros(horizon)
    last = series.groupBy(*k).agg(F.max(ts).alias("_start")).withColumn(
        "_end", F.timestamp_micros(F.unix_micros("_start") + F.lit(h))
    )
    grid = grid_times(last, "_start", "_end", freq)
    prof_keys = [c for c in k if c in profile.columns]
    out = lookup_profile(grid, profile, keys=prof_keys, ts="ts", how="left")
    return out.withColumn("lower", F.col("expected") - F.col("deviation")).withColumn(
        "upper", F.col("expected") + F.col("deviation")
    )


def forecast_rmse(actual: DataFrame, forecast: DataFrame, keys=(), ts: str = "ts", value: str = "value",
                  predicted: str = "expected") -> DataFrame:
    """Root mean squared error per series over the points present in both tables."""
    k = _keys(keys)
    joined = actual.select(*k, ts, value).join(forecast.select(*k, ts, predicted), on=[*k, ts], how="inner")
    joined = joined.where(F.col(predicted).isNotNull())
    err = F.col(value) - F.col(predicted)
    return joined.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_points"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
