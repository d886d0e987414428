"""Saved seasonal baselines: training them on a schedule, and judging traffic by the one in force at the time.

A baseline is saved with its frequency as a version of a model store, and forecasts and band tests
read it from there. Nothing here is trained on points that came after the version's time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.operators import seasonal
from trafficlens.plans import live
from trafficlens.plans import metrics as M
from trafficlens.session import checkpoint_root, scratch_path
from trafficlens.sinks.model_versions import ModelStore
from trafficlens.sources import notifications as nt
from trafficlens.sources.tables import read_table

BASELINE = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("is_weekday", T.BooleanType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("freq", T.StringType()),
])
WIDTHS = (1.0, 1.5, 3.0)


def baseline_store(path: str) -> ModelStore:
    return ModelStore(path, BASELINE)


def save_training_baseline(spark: SparkSession, root: str, path: str) -> ModelStore:
    """Save the baseline of the training split, in force from the end of that split."""
    store = baseline_store(path)
    store.save(M.seasonal_profile_training(spark, root), M.DEFAULT.train_end)
    return store


def save_weekly_baselines(series: DataFrame, path: str, freq: str = M.DEFAULT.freq) -> ModelStore:
    """Save the baseline that each Monday's training on ``series`` gives, in force from that Monday."""
    store = baseline_store(path)
    versions = seasonal.fit_weekly_profiles(series, ["service"], freq=freq)
    store.save(versions.select("origin", *BASELINE.names), F.col("origin"))
    return store


def forecast(spark: SparkSession, store: ModelStore, start: str | dt.datetime, end: str | dt.datetime, step: int = 1) -> DataFrame:
    """Expected value and deviation of every service from ``start`` to ``end``, from the baseline saved before, at its frequency."""
    model = store.as_of(spark, start)
    return seasonal.seasonal_forecast(model, start, end, model.first()["freq"], step, keys=["service"])


def judged(rows: DataFrame, store: ModelStore, time: Column, grid: Column) -> DataFrame:
    """Add the expected value and deviation that the version in force at ``time`` has for the slot of ``grid``; null for an unseen slot."""
    versions = store.table.read(rows.sparkSession).select("service", "version", *seasonal.SLOT, "expected", "deviation")
    slots = seasonal.with_slot(store.in_force(rows, ["service"], time).withColumn("_grid", grid), "_grid")
    return slots.join(versions, ["service", "version", *seasonal.SLOT], "left").drop("_grid", *seasonal.SLOT)


def refresh_report(series: DataFrame, store: ModelStore) -> DataFrame:
    """How well each saved version forecast the points after it, up to the next version's own time."""
    before = F.timestamp_micros(F.unix_micros("ts") - 1)
    points = judged(series, store, before, F.col("ts")).where("expected IS NOT NULL")
    error = F.col("value") - F.col("expected")
    return points.groupBy("service", F.to_timestamp("version").alias("origin")).agg(
        F.count("*").alias("n_points"), F.sqrt(F.avg(error * error)).alias("rmse"), F.count_if(seasonal.band_flag()).alias("n_outside"))


def _weekly_baselines(spark: SparkSession, root: str) -> tuple[DataFrame, ModelStore]:
    checkpoint_root(spark)
    prepared = M.training_series_prep(spark, root).select("service", "ts", "value").checkpoint()
    return prepared, save_weekly_baselines(prepared, scratch_path(spark, "weekly-baselines"))


def weekly_baseline_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a baseline every Monday and report, per service, how well it forecast the week after."""
    return refresh_report(*_weekly_baselines(spark, root))


def alert_load(spark: SparkSession, root: str, store: ModelStore, widths: tuple[float, ...] = WIDTHS) -> DataFrame:
    """Per service, week of arrival and band width: the announced batches, those that raise an alert, and their flagged points.

    Each batch is judged by the version in force when its first notification came; batches that came
    before the first version, or that have no points, don't count.
    """
    keys, _ = nt.parse_arrival_events(read_table(spark, root, "arrival_events"))
    files = nt.announced_files(keys)
    points = live.batch_series(files, read_table(spark, root, "metric_batches")).join(files.select("file_key", F.col("published_at").alias("arrival")), "file_key")
    points = judged(points, store, F.col("arrival"), timefn.snap_nearest(F.col("ts"), live.FREQ))
    flags = [F.count_if(seasonal.band_flag(width=w)).alias(str(i)) for i, w in enumerate(widths)]
    batches = points.groupBy("service", "file_key", F.date_trunc("week", "arrival").alias("week_start")).agg(*flags)
    each = F.array(*[F.struct(F.lit(w).alias("width"), F.col(str(i)).alias("n")) for i, w in enumerate(widths)])
    return batches.select("service", "week_start", F.inline(each)).groupBy("service", "week_start", "width").agg(
        F.count("*").alias("n_batches"), F.count_if(F.col("n") > 0).alias("n_alerts"), F.sum("n").alias("n_flagged"))


def alert_load_replay(spark: SparkSession, root: str) -> DataFrame:
    """How many alerts per week each band width would have raised, had the Monday baselines judged all announced batches."""
    return alert_load(spark, root, _weekly_baselines(spark, root)[1])


# --- reference SQL (DuckDB), the same results stated declaratively --------

WEEKLY_CTE = r"""
spans AS (SELECT service, min(ts) AS first, max(ts) AS last FROM prep_slots GROUP BY service),
mondays AS (
    SELECT service, first, last, unnest(generate_series(date_trunc('week', first), last, INTERVAL 7 DAY)) AS origin FROM spans
),
version_means AS (
    SELECT service, origin, is_weekday, hour, minute, avg(value) AS expected
    FROM mondays m JOIN prep_slots t USING (service)
    WHERE origin > first AND origin < last AND t.ts <= origin GROUP BY ALL
),
versions AS (
    SELECT service, origin, is_weekday, hour, minute, any_value(m.expected) AS expected, avg(abs(t.value - m.expected)) AS deviation
    FROM version_means m JOIN prep_slots t USING (service, is_weekday, hour, minute)
    WHERE t.ts <= origin GROUP BY ALL
)"""

WEEKLY_BASELINE_REFRESH_SQL = f"""
WITH {M.TRAINING_CTE}, {WEEKLY_CTE}
SELECT service, CAST(origin AS TIMESTAMP) AS origin, count(*) AS n_points, sqrt(avg((value - expected) * (value - expected))) AS rmse,
       count(*) FILTER (round(abs(value - expected) - deviation, 9) > 0) AS n_outside
FROM versions JOIN prep_slots t USING (service, is_weekday, hour, minute)
WHERE t.ts > origin AND t.ts <= origin + INTERVAL 7 DAY GROUP BY ALL
"""

ALERT_LOAD_REPLAY_SQL = f"""
WITH {live.LIVE_CTE}, {WEEKLY_CTE},
arrivals AS (
    SELECT k.object_key AS file_key, min(d.published_at) AS arrival
    FROM arrival_keys k JOIN arrival_chosen c USING (message_id) JOIN arrival_deliveries d USING (did)
    GROUP BY 1
),
batches AS (
    SELECT s.service, s.file_key, arrival, max(origin) AS origin
    FROM (SELECT DISTINCT service, file_key FROM live_series) s JOIN arrivals USING (file_key)
    JOIN (SELECT DISTINCT service, origin FROM versions) v ON v.service = s.service AND v.origin <= arrival GROUP BY ALL
),
points AS (
    SELECT b.*, s.value, make_timestamp((epoch_us(s.ts) + 150000000) - (epoch_us(s.ts) + 150000000) % 300000000) AS grid
    FROM batches b JOIN live_series s USING (service, file_key)
),
flagged AS (
    SELECT p.service, p.file_key, date_trunc('week', p.arrival) AS week_start, width,
           count(*) FILTER (round(abs(p.value - v.expected) - width * v.deviation, 9) > 0) AS n
    FROM points p CROSS JOIN (SELECT unnest([1.0, 1.5, 3.0]) AS width)
    LEFT JOIN versions v ON v.service = p.service AND v.origin = p.origin AND v.is_weekday = (isodow(p.grid) <= 5)
     AND v.hour = hour(p.grid) AND v.minute = minute(p.grid)
    GROUP BY ALL
)
SELECT service, CAST(week_start AS TIMESTAMP) AS week_start, CAST(width AS DOUBLE) AS width, count(*) AS n_batches,
       count(*) FILTER (n > 0) AS n_alerts, CAST(sum(n) AS BIGINT) AS n_flagged
FROM flagged GROUP BY ALL
"""
