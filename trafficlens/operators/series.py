"""Series operators: collapse, resample, gap fill, smoothing, rescaling, splits and slices.

A series is a long table ``(keys..., ts, value)``. ``keys`` names the series and is
what makes the work parallel: every window below is partitioned by it. After the
raw events are reduced by built-in aggregation a series holds at most one row per
grid step (about 105,000 rows per year at five minutes), so one series per task
is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import timefn


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def collapse_max(points: DataFrame, keys=(), ts: str = "ts", value: str = "value") -> DataFrame:
    """Maximum value per timestamp across files and metrics (the training path)."""
    k = _keys(keys)
    return points.groupBy(*k, ts).agg(F.max(value).alias(value))


def collapse_sum(points: DataFrame, keys=(), ts: str = "ts", value: str = "value") -> DataFrame:
    """Sum per timestamp (the live path)."""
    k = _keys(keys)
    return points.groupBy(*k, ts).agg(F.sum(value).alias(value))


def resample_sum(series: DataFrame, freq="5min", keys=(), ts: str = "ts", value: str = "value",
                 fill: bool = True) -> DataFrame:
    """Sum into left-closed buckets labelled by their start.

    With ``fill`` the empty buckets between each series' first and last non-empty
    bucket are emitted with 0, so the result is a regular grid.
    """
    k = _keys(keys)
    bucketed = series.groupBy(*k, timefn.snap_floor(F.col(ts), freq).alias(ts)).agg(
        F.sum(value).alias(value)
    )
    if not fill:
        return bucketed
    return fill_gaps(bucketed, freq, keys=k, ts=ts, fill_values={value: 0})


def fill_gaps(series: DataFrame, freq, keys=(), ts: str = "ts", fill_values: dict | None = None) -> DataFrame:
    """Complete a bucketed series to every grid time between its first and last row.

    Each row looks at the next row of its series (``lead`` over a window
    partitioned by the keys and ordered by time) and emits itself plus the empty
    grid times up to the next row. No self-join: the window's partitioning and
    order are the ones a following time-ordered window (smoothing, positions)
    needs, so the plan shuffles once. Inserted rows take ``fill_values``; other
    columns are null there.
    """
    k = _keys(keys)
    step = timefn.freq_micros(freq)
    w = Window.partitionBy(*k).orderBy(ts)
    us = F.unix_micros(F.col(ts))
    nxt = F.unix_micros(F.lead(F.col(ts)).over(w))
    gap_end = F.greatest(F.coalesce(nxt - F.lit(step), us), us)
    others = [c for c in series.columns if c not in (*k, ts)]
    spread = series.withColumn("_end", gap_end).select(
        *k, *others, F.posexplode(F.sequence(us, F.col("_end"), F.lit(step))).alias("_pos", "_us")
    )
    own = F.col("_pos") == 0
    return spread.select(
        *k,
        F.timestamp_micros("_us").alias(ts),
        *[
            F.when(own, F.col(c))
            .otherwise(F.lit((fill_values or {}).get(c)).cast(series.schema[c].dataType))
            .alias(c)
            for c in others
        ],
    )


def smooth(series: DataFrame, n: int = 5, direction: str = "forward", keys=(), ts: str = "ts",
           value: str = "value", out: str | None = None) -> DataFrame:
    """Moving mean over n points.

    ``forward``: mean of the current and next n-1 points, positions past the end
    repeating the series' last value. ``backward``: mean of the previous n-1 and the
    current point, positions before the start repeating the first value.
    """
    k = _keys(keys)
    out = out or value
    v = F.col(value).cast("double")
    # The edge value is one aggregate over the whole series (an unordered frame is
    # evaluated once per partition; a per-row unbounded frame would be quadratic).
    whole = Window.partitionBy(*k)
    if direction == "forward":
        frame = Window.partitionBy(*k).orderBy(ts).rowsBetween(0, n - 1)
        edge_value = F.max_by(v, F.col(ts)).over(whole)
    elif direction == "backward":
        frame = Window.partitionBy(*k).orderBy(ts).rowsBetween(-(n - 1), 0)
        edge_value = F.min_by(v, F.col(ts)).over(whole)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    total = F.sum(v).over(frame)
    count = F.count(v).over(frame)
    return series.withColumn(out, (total + (F.lit(n) - count) * edge_value) / F.lit(n))


def rescale_interval(series: DataFrame, start, end, factor: float = 0.5, ts: str = "ts",
                     value: str = "value") -> DataFrame:
    """Multiply values with ``start <= ts < end`` by ``factor`` (a mis-scaled stretch)."""
    inside = (F.col(ts) >= timefn.ts_lit(start)) & (F.col(ts) < timefn.ts_lit(end))
    return series.withColumn(value, F.when(inside, F.col(value) * F.lit(factor)).otherwise(F.col(value)))


def split_by_time(series: DataFrame, train_end, test_end, ts: str = "ts", out: str = "split") -> DataFrame:
    """``train`` for ``ts <= train_end``, ``test`` for ``train_end < ts <= test_end``; later rows dropped."""
    t = F.col(ts)
    label = F.when(t <= timefn.ts_lit(train_end), F.lit("train")).when(
        t <= timefn.ts_lit(test_end), F.lit("test")
    )
    return series.withColumn(out, label).where(F.col(out).isNotNull())


def slice_time(series: DataFrame, start=None, end=None, closed: str = "left", ts: str = "ts") -> DataFrame:
    """Rows in a time range; ``closed`` is 'left', 'right', 'both' or 'neither'.

    A plain range predicate, so it is pushed down to the scan when ``ts`` is a
    stored column.
    """
    t = F.col(ts)
    cond = F.lit(True)
    if start is not None:
        lo = timefn.ts_lit(start)
        cond = cond & ((t >= lo) if closed in ("left", "both") else (t > lo))
    if end is not None:
        hi = timefn.ts_lit(end)
        cond = cond & ((t <= hi) if closed in ("right", "both") else (t < hi))
    return series.where(cond)


def calendar_features(series: DataFrame, holiday_end, ts: str = "ts") -> DataFrame:
    """``is_holiday`` = 1 before midnight of ``holiday_end``; ``is_weekend`` = 1 on Saturday and Sunday."""
    return series.withColumn("is_holiday", timefn.is_holiday(F.col(ts), holiday_end)).withColumn(
        "is_weekend", timefn.is_weekend(F.col(ts))
    )


def split_by_fraction(series: DataFrame, fraction: float = 0.8, skip: int = 0, gap: int = 1, keys=(),
                      ts: str = "ts") -> DataFrame:
    """Positional split: with e = round(n * fraction) (halves to even), train is
    positions ``[skip, e)`` and test ``[e + gap, n)``, 0-based in time order."""
    k = _keys(keys)
    ordered = Window.partitionBy(*k).orderBy(ts)
    whole = Window.partitionBy(*k)
    with_pos = series.withColumn("position", F.row_number().over(ordered) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    e = F.bround(F.col("_n") * F.lit(fraction), 0).cast("bigint")
    label = F.when((F.col("position") >= skip) & (F.col("position") < e), F.lit("train")).when(
        (F.col("position") >= e + F.lit(gap)) & (F.col("position") < F.col("_n")), F.lit("test")
    )
    return with_pos.withColumn("split", label).where(F.col("split").isNotNull()).drop("_n")


def order_series(series: DataFrame, keys=(), ts: str = "ts", out: str = "position") -> DataFrame:
    """Number points 1, 2, ... in time order within each series."""
    k = _keys(keys)
    return series.withColumn(out, F.row_number().over(Window.partitionBy(*k).orderBy(ts)).cast("bigint"))


def weekly_overlay(series: DataFrame, first_n: int = 4, keys=(), ts: str = "ts") -> DataFrame:
    """Overlay calendar weeks: ``week_start`` (Monday), ``week_index`` by date and
    ``position`` within the week; keeps the first ``first_n`` weeks."""
    k = _keys(keys)
    week_start = F.date_sub(F.to_date(F.col(ts)), F.weekday(F.col(ts)))
    with_week = series.withColumn("week_start", week_start)
    weeks = with_week.select(*k, "week_start").distinct()
    weeks = weeks.withColumn(
        "week_index", F.row_number().over(Window.partitionBy(*k).orderBy("week_start")).cast("int")
    ).where(F.col("week_index") <= first_n)
    kept = with_week.join(weeks, on=[*k, "week_start"], how="inner")
    return kept.withColumn(
        "position",
        (F.row_number().over(Window.partitionBy(*k, "week_start").orderBy(ts)) - 1).cast("int"),
    )


def concat_series(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    if not parts:
        raise ValueError("concat_series needs at least one part")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_days(series: DataFrame, keys=(), ts: str = "ts", out: str = "day") -> DataFrame:
    """The distinct calendar days of each series."""
    k = _keys(keys)
    return series.select(*k, F.to_date(F.col(ts)).alias(out)).distinct()


def prepare_features(df: DataFrame, cols: Sequence[str], out: str = "features", decimals: int = 3) -> DataFrame:
    """Drop rows with a null feature, round each to ``decimals`` (halves to even) and build the vector."""
    scale = float(10**decimals)
    cleaned = df.dropna(subset=list(cols))
    rounded = [F.rint(F.col(c).cast("double") * F.lit(scale)) / F.lit(scale) for c in cols]
    return cleaned.withColumn(out, F.array(*rounded))


def round_half_even(c: Column, decimals: int = 3) -> Column:
    scale = float(10**decimals)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
