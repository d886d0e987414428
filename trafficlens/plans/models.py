"""Model jobs: random cut forests on flow counts; decomposition, stationarity, Holt-Winters
and the global probabilistic forecaster on the metric training series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import detect, forecast, forest, series
from trafficlens.plans import flows
from trafficlens.plans import metrics as M

# --- random cut forest over per-minute flow counts -------------------------

FOREST_WEEK = ("2019-01-14 00:00:00", "2019-01-21 00:00:00")


def minute_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute flow counts as forest rows: ``minute, n, features = [n]``."""
    counts = flows.flow_log_minute_counts(spark, root)
    return series.prepare_features(counts.select("minute", F.col("n").cast("double").alias("n")), ["n"])


def train_forest(spark: SparkSession, root: str, trees: int = 100, sample_size: int = 512, seed: int = 0,
                 week=FOREST_WEEK) -> DataFrame:
    train = series.slice_time(minute_features(spark, root), week[0], week[1], ts="minute")
    return forest.fit_cut_forest(train, "features", "minute", trees=trees, sample_size=sample_size, seed=seed)


def fit_cut_forest(spark: SparkSession, root: str) -> DataFrame:
    """A 100-tree forest of 512 sampled points per tree on one week of minute counts."""
    return train_forest(spark, root)


def score_cut_forest(spark: SparkSession, root: str) -> DataFrame:
    """Every minute count scored by the forest trained on the reference week."""
    model = train_forest(spark, root)
    scored = forest.score_cut_forest(minute_features(spark, root), model, "features", "minute")
    return scored.select("minute", "n", "score")


def batch_forest_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Scores with an overall and a per-day cutoff of mean + k population deviations."""
    scored = score_cut_forest(spark, root)
    overall = detect.sigma_cutoffs(scored.withColumn("_all", F.lit(0)), ["_all"], "score", k, 0)
    with_overall = scored.withColumn("_all", F.lit(0)).join(F.broadcast(overall), "_all").drop("_all")
    daily = detect.daily_sigma_anomalies(with_overall.withColumnRenamed("cutoff", "overall_cutoff"),
                                         ts="minute", score="score", k=k)
    return daily.select(
        "minute", "n", "score", F.col("overall_cutoff").alias("cutoff"),
        (F.col("score") > F.col("overall_cutoff")).alias("is_anomaly"), "day",
        F.col("cutoff").alias("daily_cutoff"), F.col("is_anomaly").alias("is_daily_anomaly"),
    )


# --- diagnostics on the metric training series ------------------------------


def _train(spark: SparkSession, root: str) -> DataFrame:
    return M.training_series_prep(spark, root).where(F.col("split") == "train").select("service", "ts", "value")


def seasonal_decompose(spark: SparkSession, root: str, period: int = 288) -> DataFrame:
    return forecast.seasonal_decompose(_train(spark, root), period, keys=["service"]).select(
        "service", "ts", "value", "trend", "seasonal", "residual")


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    return forecast.adf_test(_train(spark, root), keys=["service"]).select(
        "service", "statistic", "used_lag", "n_obs", "is_stationary_5pct")


# --- Holt-Winters -----------------------------------------------------------

HW_PERIOD = 2016
HW_OFFSET = 1.0  # added before multiplicative fitting: the series contains zeros


def holt_winters_fit(spark: SparkSession, root: str, mode: str = "mul", trend: bool = False) -> DataFrame:
    """Seasonal exponential smoothing per service on the training split (season = one week)."""
    return forecast.fit_holt_winters(_train(spark, root), HW_PERIOD, mode, trend, keys=["service"],
                                     offset=HW_OFFSET if mode == "mul" else 0.0)


def holt_winters_forecast(spark: SparkSession, root: str, start: str = "2019-01-28 00:05:00",
                          end: str = "2019-02-04 00:00:00") -> DataFrame:
    model = holt_winters_fit(spark, root)
    return forecast.forecast_holt_winters(model, start, end, "5min", keys=["service"]).select(
        "service", "ts", "step", "forecast")


def holt_winters_evaluation(spark: SparkSession, root: str, fraction: float = 0.8, skip: int = 3000) -> DataFrame:
    """Fit on a time-ordered 80/20 positional split (first ``skip`` points dropped, one point
    left out between the parts) and report the test RMSE per service."""
    prep = M.training_series_prep(spark, root).select("service", "ts", "value")
    parts = series.split_by_fraction(prep, fraction, skip, 1, keys=["service"]).persist()
    train = parts.where(F.col("split") == "train").select("service", "ts", "value")
    test = parts.where(F.col("split") == "test").select("service", "ts", "value")
    model = forecast.fit_holt_winters(train, HW_PERIOD, "mul", False, keys=["service"], offset=HW_OFFSET)
    pred = forecast.predict_holt_winters(model, test, keys=["service"])
    err = F.col("value") - F.col("forecast")
    scores = pred.groupBy("service").agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("test_rmse"))
    return model.join(scores, "service", "left").select(
        "service", "mode", "alpha", "gamma", "n_obs", "n_test", "train_rmse", "test_rmse", "status")


def seasonality_mode_selection(spark: SparkSession, root: str) -> DataFrame:
    """Fit additive and multiplicative seasonality on the training split; keep the lower training RMSE.

    ``selected_mode`` is null where neither could be fitted.
    """
    train = _train(spark, root).persist()
    add = forecast.fit_holt_winters(train, HW_PERIOD, "add", False, keys=["service"])
    mul = forecast.fit_holt_winters(train, HW_PERIOD, "mul", False, keys=["service"], offset=HW_OFFSET)
    both = add.select("service", F.col("train_rmse").alias("rmse_add"), F.col("status").alias("status_add")).join(
        mul.select("service", F.col("train_rmse").alias("rmse_mul"), F.col("status").alias("status_mul")), "service")
    neither = F.col("rmse_add").isNull() & F.col("rmse_mul").isNull()
    pick = F.when(neither, F.lit(None)).when(F.col("rmse_mul").isNull(), F.lit("add")).when(F.col("rmse_add").isNull(), F.lit("mul")) \
        .when(F.col("rmse_mul") < F.col("rmse_add"), F.lit("mul")).otherwise(F.lit("add"))
    return both.withColumn("selected_mode", pick)


# --- global probabilistic forecaster ----------------------------------------


def probabilistic_week_forecast(spark: SparkSession, root: str, num_samples: int = 100) -> DataFrame:
    """Train one model over all services on the training split, then forecast the following
    week (2016 five-minute steps) as 0.1, 0.5 and 0.9 quantiles of sampled paths."""
    train = series.calendar_features(_train(spark, root), M.DEFAULT.holiday_end).persist()
    coefficients, stats = forecast.fit_probabilistic(train, keys=["service"])
    last = train.groupBy("service").agg(F.max("ts").alias("last_ts"))
    future = forecast.future_covariates(last, "last_ts", "5min", 2016, keys=["service"])
    return forecast.forecast_quantiles(train, future, coefficients, stats, keys=["service"],
                                       num_samples=num_samples)


# Additive decomposition of the training split with a 288-point (one day) season:
# centred 2x288 moving average, phase means of the detrended values, centred.
SEASONAL_DECOMPOSE_SQL = f"""
WITH {M.TRAINING_CTE},
train AS (SELECT service, ts, CAST(value AS DOUBLE) AS value FROM prep WHERE split = 'train'),
framed AS (
    SELECT service, ts, value,
           row_number() OVER w - 1 AS pos,
           count(*) OVER (PARTITION BY service) AS n,
           sum(value) OVER (w ROWS BETWEEN 144 PRECEDING AND 144 FOLLOWING) AS s,
           count(value) OVER (w ROWS BETWEEN 144 PRECEDING AND 144 FOLLOWING) AS c,
           lag(value, 144) OVER w AS lg, lead(value, 144) OVER w AS ld
    FROM train WINDOW w AS (PARTITION BY service ORDER BY ts)
),
trended AS (
    SELECT service, ts, value, pos % 288 AS phase,
           CASE WHEN c = 289 THEN (s - 0.5 * (lg + ld)) / 288 END AS trend
    FROM framed WHERE n >= 576
),
phases AS (SELECT service, phase, avg(value - trend) AS pm FROM trended GROUP BY service, phase),
centre AS (SELECT service, avg(pm) AS centre FROM phases GROUP BY service)
SELECT t.service, t.ts, t.value, t.trend, p.pm - c.centre AS seasonal,
       t.value - t.trend - (p.pm - c.centre) AS residual
FROM trended t JOIN phases p USING (service, phase) JOIN centre c USING (service)
"""
