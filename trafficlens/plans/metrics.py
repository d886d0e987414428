"""Jobs over metric batch files: clean training series, baseline models and band tests.

The training chain is one lazy plan::

    parse batches -> keep response codes -> max per ts -> 5-minute sums (gap filled)
    -> forward smoothing -> rescale the mis-scaled stretch -> train/test split

Every function taking ``(spark, root)`` reads the landing tables under ``root``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.operators import incidents, seasonal, series
from trafficlens.session import checkpoint_root
from trafficlens.sinks import writers
from trafficlens.sinks.snapshots import SnapshotTable
from trafficlens.sources import metric_batches as mb
from trafficlens.sources.tables import read_table


STORED_POINTS = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("file_key", "service", "metric", "label")),
    T.StructField("ts", T.TimestampType()),
    *(T.StructField(name, T.DoubleType()) for name in ("sample_count", "sum", "average")),
    T.StructField("unit", T.StringType()),
    T.StructField("day", T.StringType()),
])
STORED_QUARANTINE = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("day", T.StringType()),
])


@dataclass(frozen=True)
class PrepConfig:
    """Parameters of the training preparation job."""

    freq: str = "5min"
    smooth_points: int = 5
    rescale_start: str = "2019-01-26 00:00:00"
    rescale_end: str = "2019-01-31 08:55:00"
    rescale_factor: float = 0.5
    train_end: str = "2019-01-28 00:00:00"
    test_end: str = "2019-02-04 00:00:00"
    holiday_end: str = "2019-01-07"


DEFAULT = PrepConfig()


def metric_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per (file, metric, datapoint) of every parseable batch file."""
    points, _ = mb.batch_points(read_table(spark, root, "metric_batches"))
    return points


def metric_quarantine(spark: SparkSession, root: str) -> DataFrame:
    _, quarantine = mb.batch_points(read_table(spark, root, "metric_batches"))
    return quarantine


def store_metric_points(batches: DataFrame, output: str) -> dict[str, SnapshotTable]:
    """Parse batch files into the tables ``points`` and ``quarantine`` below ``output``, by the day in the files' names.

    ``batches`` has the columns of the landed table, from there or from ``read_metric_batch_files``. What the
    tables held of these files is replaced, so running it again changes nothing, and a file that
    is delivered whole after all leaves the quarantine.
    """
    tables = {name: SnapshotTable(f"{output.rstrip('/')}/{name}", schema) for name, schema in (("points", STORED_POINTS), ("quarantine", STORED_QUARANTINE))}
    day = mb.file_day(F.col("file_key")).alias("day")
    files = batches.select(day, "file_key").distinct()
    for table, rows in zip(tables.values(), mb.batch_points(batches), strict=True):
        table.replace_keys(rows.select("*", day), files)
    return tables


def prepare_training_series(points: DataFrame, cfg: PrepConfig = DEFAULT) -> DataFrame:
    """Parsed points -> ``(service, ts, value, split)``; the steps run in this order."""
    codes = mb.select_metrics(points, mb.RESPONSE_CODES, "sample_count")
    raw = series.collapse_max(codes, keys=["service"])
    regular = series.resample_sum(raw, cfg.freq, keys=["service"])
    smoothed = series.smooth(regular, cfg.smooth_points, "forward", keys=["service"])
    rescaled = series.rescale_interval(smoothed, cfg.rescale_start, cfg.rescale_end, cfg.rescale_factor)
    split = series.split_by_time(rescaled, cfg.train_end, cfg.test_end)
    return split.select("service", "ts", F.col("value").cast("double").alias("value"), "split")


def training_series_prep(spark: SparkSession, root: str) -> DataFrame:
    return prepare_training_series(metric_points(spark, root))


def _split(prep: DataFrame, name: str) -> DataFrame:
    return prep.where(F.col("split") == name).select("service", "ts", "value")


def seasonal_profile_training(spark: SparkSession, root: str) -> DataFrame:
    prep = training_series_prep(spark, root)
    return seasonal.fit_seasonal_profile(_split(prep, "train"), keys=["service"], freq=DEFAULT.freq).select(
        "service", "is_weekday", "hour", "minute", "n_points", "expected", "deviation", "freq"
    )


def seasonal_profile_std(spark: SparkSession, root: str) -> DataFrame:
    prep = training_series_prep(spark, root)
    return seasonal.fit_seasonal_profile(
        _split(prep, "train"), keys=["service"], freq=None, deviation="std"
    ).select("service", "is_weekday", "hour", "minute", "n_points", "expected", "deviation")


def _test_band(spark: SparkSession, root: str, width: float) -> DataFrame:
    prep = training_series_prep(spark, root)
    return seasonal.train_test_band(prep, width=width, keys=["service"])


def test_week_band_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Test-week points outside one deviation of their slot's expectation."""
    return _test_band(spark, root, 1.0).select("service", "ts", "value", "expected", "deviation", "direction")


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring test-week anomalies as incidents, with the number of services that each hit at once."""
    checkpoint_root(spark)
    return incidents.count_overlaps(incidents.join_neighbours(test_week_band_anomalies(spark, root)).checkpoint())


def band_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """The report variant: a band of one and a half deviations."""
    return _test_band(spark, root, 1.5).select("service", "ts", "value", "expected", "deviation")


def seasonal_forecast(spark: SparkSession, root: str, start: str = "2019-02-04 00:01:00",
                      end: str = "2019-02-05 00:00:00", step: int = 1) -> DataFrame:
    profile = seasonal_profile_training(spark, root)
    return seasonal.seasonal_forecast(profile, start, end, DEFAULT.freq, step, keys=["service"]).select(
        "service", "ts", "expected", "deviation"
    )


def baseline_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the slot expectation (fitted on train) against the test rows, in one window pass."""
    prep = seasonal.with_slot(training_series_prep(spark, root))
    slot_w = Window.partitionBy("service", *seasonal.SLOT)
    with_expected = prep.withColumn(
        "expected", F.avg(F.when(F.col("split") == "train", F.col("value"))).over(slot_w)
    )
    test = with_expected.where((F.col("split") == "test") & F.col("expected").isNotNull())
    err = F.col("value") - F.col("expected")
    return test.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_points"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def pack_series(prep: DataFrame, holiday_end: str = DEFAULT.holiday_end) -> DataFrame:
    """One record per (service, split): ``start``, ordered ``target`` and the covariate arrays.

    A packed record is by definition a whole series; its size is bounded by the
    time span of the split (one value per grid step), not by the raw data volume.
    """
    feats = series.calendar_features(prep, holiday_end)
    packed = feats.groupBy("service", "split").agg(
        F.min("ts").alias("_start"),
        F.sort_array(F.collect_list(F.struct("ts", "value", "is_holiday", "is_weekend"))).alias("_pts"),
    )
    return packed.select(
        "service",
        "split",
        F.date_format("_start", "yyyy-MM-dd HH:mm:ss").alias("start"),
        F.transform("_pts", lambda p: p["value"]).alias("target"),
        F.array(
            F.transform("_pts", lambda p: p["is_holiday"]), F.transform("_pts", lambda p: p["is_weekend"])
        ).alias("dynamic_feat"),
        F.lit(None).cast("int").alias("cat"),
    )


def packed_training_series(spark: SparkSession, root: str) -> DataFrame:
    return pack_series(training_series_prep(spark, root))


def future_covariates_of(last: DataFrame, freq: str = "5min", horizon_steps: int = 2016,
                         keys=("service",)) -> DataFrame:
    """Steps 1..horizon after each series' last time with holiday 0 and the weekend flag."""
    step = timefn.freq_micros(freq)
    k = list(keys)
    rows = last.select(*k, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon_steps))).alias("step"))
    ts = F.timestamp_micros(F.unix_micros("_last") + F.col("step").cast("bigint") * F.lit(step))
    return rows.select(*k, F.col("step").cast("int").alias("step"), ts.alias("ts")).select(
        *k, "step", "ts", F.lit(0).alias("is_holiday"), timefn.is_weekend(F.col("ts")).alias("is_weekend")
    )


def future_covariates(spark: SparkSession, root: str) -> DataFrame:
    prep = training_series_prep(spark, root)
    last = _split(prep, "test").groupBy("service").agg(F.max("ts").alias("_last"))
    return future_covariates_of(last).select("service", "step", "ts", "is_holiday", "is_weekend")


def snapped_point_times(spark: SparkSession, root: str, freq: str = "5min") -> DataFrame:
    pts = metric_points(spark, root).where(F.col("metric").startswith("response-code-"))
    return pts.select(
        "file_key", "metric", "ts",
        timefn.snap_floor(F.col("ts"), freq).alias("floor_ts"),
        timefn.snap_ceil(F.col("ts"), freq).alias("ceil_ts"),
    )


def reference_week_lookup(probes: DataFrame, history: DataFrame, week_start: str, lookback="15min",
                          keys=("service",)) -> DataFrame:
    """Map each probe to the same weekday and clock time of the reference week starting
    ``week_start`` and return history rows in the open interval ``(ref - lookback, ref)``.

    A range join done as an equi-join: history is binned by ``lookback``; each probe
    touches at most two bins, which are exploded and joined on ``(keys, bin)``, then
    the exact open-interval predicate is applied. No cartesian product.
    """
    k = list(keys)
    width = timefn.freq_micros(lookback)
    week0 = timefn.ts_lit(week_start)
    t = F.col("probe_ts")
    clock_us = F.unix_micros(t) - F.unix_micros(F.date_trunc("day", t))
    ref = F.timestamp_micros(
        F.unix_micros(week0) + F.weekday(t).cast("bigint") * F.lit(86_400_000_000) + clock_us
    )
    p = probes.withColumn("ref_ts", ref)
    lo_bin = F.floor((F.unix_micros("ref_ts") - F.lit(width)) / F.lit(width))
    hi_bin = F.floor(F.unix_micros("ref_ts") / F.lit(width))
    p = p.withColumn("_bin", F.explode(F.array_distinct(F.array(lo_bin, hi_bin))))
    h = history.withColumn("_bin", F.floor(F.unix_micros("history_ts") / F.lit(width)))
    joined = p.join(h, on=[*k, "_bin"], how="inner")
    within = (F.unix_micros("history_ts") > F.unix_micros("ref_ts") - F.lit(width)) & (
        F.col("history_ts") < F.col("ref_ts")
    )
    return joined.where(within).drop("_bin")


def reference_week_history(spark: SparkSession, root: str, week_start: str = "2019-01-14 00:00:00") -> DataFrame:
    prep = training_series_prep(spark, root)
    probes = _split(prep, "test").select("service", F.col("ts").alias("probe_ts"))
    history = _split(prep, "train").select("service", F.col("ts").alias("history_ts"), "value")
    return reference_week_lookup(probes, history, week_start).select(
        "service", "probe_ts", "ref_ts", "history_ts", "value"
    )


def run_training_prep(spark: SparkSession, root: str, output: str, freq: str = "5min") -> dict[str, str]:
    """The training preparation job: quarantine, CSV series and packed JSON lines per service.

    Writes under ``output``: ``quarantine/`` (unparseable batch files), ``train/`` and
    ``test/`` (header-less ``ts,value`` CSV, one folder per service) and ``packed/``
    (one JSON line per service and split).
    """
    cfg = PrepConfig(freq=freq)
    points, quarantine = mb.batch_points(read_table(spark, root, "metric_batches"))
    prep = prepare_training_series(points, cfg).persist()
    out = output.rstrip("/")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    for name in ("train", "test"):
        writers.write_csv(
            prep.where(F.col("split") == name), f"{out}/{name}", columns=["service", "ts", "value"],
            header=False, partition_by=["service"], order_by=["ts"],
        )
    writers.write_series_jsonl(pack_series(prep, cfg.holiday_end), f"{out}/packed", partition_by=["service"])
    prep.unpersist()
    return {"quarantine": f"{out}/quarantine", "train": f"{out}/train", "test": f"{out}/test",
            "packed": f"{out}/packed"}


# --- reference SQL (DuckDB), the same results stated declaratively --------
# The literal text becomes JSON by the same datetime rewrite plus double quotes.

METRIC_POINTS_CTE = r"""
metric_files AS (
    SELECT file_key, arg_max(body, (written_at, body)) AS body FROM metric_batches GROUP BY file_key
),
metric_docs AS (
    SELECT file_key,
           replace(regexp_replace(body, 'datetime\.datetime\(\s*([0-9][0-9,\s]*?)\s*(?:,\s*tzinfo\s*=\s*[A-Za-z_.]+(?:\([^()]*\))?)?\s*\)',
                                  '[\1]', 'g'), chr(39), chr(34)) AS doc
    FROM metric_files
),
metric_valid AS (
    SELECT file_key, doc FROM metric_docs
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
metric_entries AS (SELECT file_key, doc, unnest(json_keys(doc)) AS metric FROM metric_valid),
metric_values AS (
    SELECT file_key, metric, json_extract(doc, '$."' || metric || '"') AS m FROM metric_entries
),
metric_raw AS (
    SELECT file_key, metric, json_extract_string(m, '$.Label') AS label,
           unnest(json_extract(m, '$.Datapoints[*]')) AS p
    FROM metric_values WHERE json_type(m) = 'OBJECT'
),
metric_points AS (
    SELECT file_key, regexp_extract(file_key, '^metrics/([^/]+)/', 1) AS service, metric, label,
           make_timestamp(CAST(json_extract_string(p, '$.Timestamp[0]') AS BIGINT),
                          CAST(json_extract_string(p, '$.Timestamp[1]') AS BIGINT),
                          CAST(json_extract_string(p, '$.Timestamp[2]') AS BIGINT),
                          CAST(json_extract_string(p, '$.Timestamp[3]') AS BIGINT),
                          CAST(json_extract_string(p, '$.Timestamp[4]') AS BIGINT),
                          coalesce(CAST(json_extract_string(p, '$.Timestamp[5]') AS DOUBLE), 0)
                          + coalesce(CAST(json_extract_string(p, '$.Timestamp[6]') AS DOUBLE), 0) / 1e6) AS ts,
           TRY_CAST(json_extract_string(p, '$.SampleCount') AS DOUBLE) AS sample_count,
           TRY_CAST(json_extract_string(p, '$.Sum') AS DOUBLE) AS sum,
           TRY_CAST(json_extract_string(p, '$.Average') AS DOUBLE) AS average,
           json_extract_string(p, '$.Unit') AS unit
    FROM metric_raw
)"""

TRAINING_CTE = METRIC_POINTS_CTE + r""",
code_points AS (
    SELECT service, ts, sample_count FROM metric_points
    WHERE metric IN ('response-code-200', 'response-code-4xx', 'response-code-5xx') AND sample_count IS NOT NULL
),
raw_max AS (SELECT service, ts, max(sample_count) AS v FROM code_points GROUP BY ALL),
bucket_sums AS (
    SELECT service, epoch_us(ts) - epoch_us(ts) % 300000000 AS us, sum(v) AS v FROM raw_max GROUP BY ALL
),
bucket_grid AS (
    SELECT service, unnest(generate_series(min(us), max(us), 300000000)) AS us FROM bucket_sums GROUP BY service
),
regular AS (
    SELECT g.service, make_timestamp(g.us) AS ts, coalesce(b.v, 0) AS v
    FROM bucket_grid g LEFT JOIN bucket_sums b USING (service, us)
),
smoothed AS (
    SELECT service, ts,
           (sum(v) OVER w + (5 - count(v) OVER w) * last_value(v) OVER whole) / 5 AS v
    FROM regular
    WINDOW w AS (PARTITION BY service ORDER BY ts ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING),
           whole AS (PARTITION BY service ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
prep AS (
    SELECT service, ts,
           CASE WHEN ts >= TIMESTAMP '2019-01-26 00:00:00' AND ts < TIMESTAMP '2019-01-31 08:55:00'
                THEN v * 0.5 ELSE v END AS value,
           CASE WHEN ts <= TIMESTAMP '2019-01-28 00:00:00' THEN 'train'
                WHEN ts <= TIMESTAMP '2019-02-04 00:00:00' THEN 'test' END AS split
    FROM smoothed
),
prep_slots AS (
    SELECT service, ts, value, split, isodow(ts) <= 5 AS is_weekday,
           CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute
    FROM prep WHERE split IS NOT NULL
),
slot_means AS (
    SELECT service, is_weekday, hour, minute, count(*) AS n_points, avg(value) AS expected,
           stddev_samp(value) AS std
    FROM prep_slots WHERE split = 'train' GROUP BY ALL
),
profile AS (
    SELECT t.service, t.is_weekday, t.hour, t.minute, CAST(any_value(m.n_points) AS BIGINT) AS n_points,
           any_value(m.expected) AS expected, avg(abs(t.value - m.expected)) AS deviation, any_value(m.std) AS std
    FROM prep_slots t JOIN slot_means m USING (service, is_weekday, hour, minute)
    WHERE t.split = 'train'
    GROUP BY t.service, t.is_weekday, t.hour, t.minute
),
test_points AS (
    SELECT t.service, t.ts, t.value, p.expected, p.deviation
    FROM prep_slots t JOIN profile p USING (service, is_weekday, hour, minute)
    WHERE t.split = 'test'
)"""

METRIC_BATCH_POINTS_SQL = f"""
WITH {METRIC_POINTS_CTE}
SELECT file_key, service, metric, label, ts, sample_count, sum, average, unit FROM metric_points
"""

TRAINING_SERIES_PREP_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, ts, value, split FROM prep WHERE split IS NOT NULL
"""

SEASONAL_PROFILE_TRAINING_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, is_weekday, hour, minute, n_points, expected, deviation, '5min' AS freq FROM profile
"""

SEASONAL_PROFILE_STD_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, is_weekday, hour, minute, n_points, expected, std AS deviation FROM profile
"""

TEST_WEEK_BAND_ANOMALIES_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, ts, value, expected, deviation,
       CASE WHEN value > expected THEN 'high' ELSE 'low' END AS direction
FROM test_points WHERE round(abs(value - expected) - deviation, 9) > 0
"""

ANOMALY_INCIDENTS_SQL = f"""
WITH {TRAINING_CTE},
flagged AS (
    SELECT *, CASE WHEN value > expected THEN 'high' ELSE 'low' END AS direction FROM test_points
    WHERE round(abs(value - expected) - deviation, 9) > 0
),
opened AS (
    SELECT *, ts - lag(ts) OVER w IS DISTINCT FROM INTERVAL 5 MINUTE AS first FROM flagged WINDOW w AS (PARTITION BY service, direction ORDER BY ts)
),
runs AS (SELECT *, sum(first::INT) OVER (PARTITION BY service, direction ORDER BY ts) AS run FROM opened),
incidents AS (
    SELECT service, min(ts) AS start_ts, max(ts) AS end_ts, direction, count(*) AS n_points,
           first(ts ORDER BY round(abs(value - expected), 6) DESC, ts) AS peak_ts,
           first(value ORDER BY round(abs(value - expected), 6) DESC, ts) AS peak_value, sum(value - expected) AS excess
    FROM runs GROUP BY service, direction, run
)
SELECT *, (SELECT count(DISTINCT o.service) FROM incidents o
           WHERE o.direction = i.direction AND o.start_ts <= i.end_ts AND o.end_ts >= i.start_ts) AS n_services
FROM incidents i
"""

BAND_ANOMALY_REPORT_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, ts, value, expected, deviation
FROM test_points WHERE round(abs(value - expected) - 1.5 * deviation, 9) > 0
"""

BASELINE_TEST_RMSE_SQL = f"""
WITH {TRAINING_CTE}
SELECT service, count(*) AS n_points, sqrt(avg((value - expected) * (value - expected))) AS rmse
FROM test_points GROUP BY service
"""

SEASONAL_FORECAST_SQL = f"""
WITH {TRAINING_CTE},
services AS (SELECT DISTINCT service FROM profile),
grid AS (
    SELECT service, unnest(generate_series(TIMESTAMP '2019-02-04 00:05:00', TIMESTAMP '2019-02-05 00:00:00',
                                           INTERVAL 5 MINUTE)) AS ts
    FROM services
)
SELECT g.service, g.ts, p.expected, p.deviation
FROM grid g LEFT JOIN profile p
  ON p.service = g.service AND p.is_weekday = (isodow(g.ts) <= 5)
 AND p.hour = hour(g.ts) AND p.minute = minute(g.ts)
"""

FUTURE_COVARIATES_SQL = f"""
WITH {TRAINING_CTE},
last_test AS (SELECT service, max(ts) AS last_ts FROM prep WHERE split = 'test' GROUP BY service),
steps AS (SELECT service, last_ts, unnest(generate_series(1, 2016)) AS step FROM last_test)
SELECT service, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL 5 MINUTE AS ts, 0 AS is_holiday,
       CASE WHEN isodow(last_ts + step * INTERVAL 5 MINUTE) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM steps
"""

# One record per (service, split): start text, ordered target and the two calendar arrays.
PACKED_TRAINING_SERIES_SQL = f"""
WITH {TRAINING_CTE},
feats AS (
    SELECT service, split, ts, value,
           CASE WHEN ts < TIMESTAMP '2019-01-07 00:00:00' THEN 1 ELSE 0 END AS is_holiday,
           CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM prep WHERE split IS NOT NULL
)
SELECT service, split, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS start,
       list(value ORDER BY ts) AS target,
       [list(is_holiday ORDER BY ts), list(is_weekend ORDER BY ts)] AS dynamic_feat,
       CAST(NULL AS INTEGER) AS cat
FROM feats GROUP BY service, split
"""

SNAPPED_POINT_TIMES_SQL = f"""
WITH {METRIC_POINTS_CTE}
SELECT file_key, metric, ts,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS floor_ts,
       make_timestamp(CASE WHEN epoch_us(ts) % 300000000 = 0 THEN epoch_us(ts)
                           ELSE epoch_us(ts) - epoch_us(ts) % 300000000 + 300000000 END) AS ceil_ts
FROM metric_points WHERE starts_with(metric, 'response-code-')
"""

REFERENCE_WEEK_HISTORY_SQL = f"""
WITH {TRAINING_CTE},
probes AS (SELECT service, ts AS probe_ts FROM prep WHERE split = 'test'),
history AS (SELECT service, ts AS history_ts, value FROM prep WHERE split = 'train'),
refs AS (
    SELECT service, probe_ts,
           TIMESTAMP '2019-01-14 00:00:00' + CAST(isodow(probe_ts) - 1 AS INTEGER) * INTERVAL 1 DAY
           + (probe_ts - date_trunc('day', probe_ts)) AS ref_ts
    FROM probes
)
SELECT r.service, r.probe_ts, r.ref_ts, h.history_ts, h.value
FROM refs r JOIN history h
  ON h.service = r.service AND h.history_ts > r.ref_ts - INTERVAL 15 MINUTE AND h.history_ts < r.ref_ts
"""
