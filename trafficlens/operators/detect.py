"""Score-based detection: sigma cutoffs, fixed thresholds, ranking, latest anomaly and alerts.

Cutoffs are computed with hash aggregates (map-side partial aggregation) and
joined back on the group key instead of windows over the raw rows: a window
partitioned by a source would put a hot source -- up to a third of all rows --
into one task, while the aggregate reduces it before the shuffle. The per-group
statistics table is tiny and is broadcast by adaptive execution at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.series import _keys


def sigma_cutoffs(scored: DataFrame, keys=(), score: str = "score", k: float = 3.0, ddof: int = 0) -> DataFrame:
    """Per group: ``cutoff = mean + k * std`` (population std for ``ddof=0``, sample for 1)."""
    g = _keys(keys)
    std = F.stddev_pop(score) if ddof == 0 else F.stddev_samp(score)
    return scored.where(F.col(score).isNotNull()).groupBy(*g).agg(
        (F.avg(score) + F.lit(k) * std).alias("cutoff")
    )


def sigma_anomalies(scored: DataFrame, keys=(), score: str = "score", k: float = 3.0, ddof: int = 0) -> DataFrame:
    """Rows with ``score > mean + k * std`` of their group (strictly)."""
    g = _keys(keys)
    rows = scored.where(F.col(score).isNotNull())
    if not g:
        # One global cutoff: a one-row table, so broadcasting it is bounded.
        rows = rows.withColumn("_all", F.lit(0))
        g = ["_all"]
        cut = F.broadcast(sigma_cutoffs(rows, g, score, k, ddof))
        return rows.join(cut, on=g, how="inner").where(F.col(score) > F.col("cutoff")).drop("_all")
    cut = sigma_cutoffs(rows, g, score, k, ddof)
    return rows.join(cut, on=g, how="inner").where(F.col(score) > F.col("cutoff"))


def daily_sigma_anomalies(scored: DataFrame, keys=(), ts: str = "ts", score: str = "score", k: float = 3.0,
                          day: str = "day") -> DataFrame:
    """Attach the per-day cutoff (mean + k population std) to every row and flag ``score > cutoff``."""
    g = _keys(keys)
    rows = scored.where(F.col(score).isNotNull()).withColumn(day, F.to_date(F.col(ts)))
    cut = sigma_cutoffs(rows, [*g, day], score, k, 0)
    return rows.join(cut, on=[*g, day], how="inner").withColumn("is_anomaly", F.col(score) > F.col("cutoff"))


def threshold_anomalies(scored: DataFrame, threshold: float = 0.5, score: str = "score") -> DataFrame:
    """``is_anomaly = score > threshold``; null when the score is null."""
    return scored.withColumn("is_anomaly", F.col(score) > F.lit(threshold))


def _descending_key(df: DataFrame, name: str):
    """An expression that sorts ascending in the column's descending order, or None
    where the type has no order-reversing negation."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.NumericType):
        return -c.cast("double") if isinstance(dtype, T.DecimalType) else -c
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    return None


def latest_anomaly(anomalies: DataFrame, keys=(), ts: str = "ts", score: str = "score", tiebreak: str = "id",
                   order: str | None = None) -> DataFrame:
    """Per group, the most recent anomaly (ties to the higher score, then the smaller ``tiebreak``)
    with a ``report`` text ``'yyyy-MM-dd HH:mm:ss---score'``. ``order`` (default ``ts``) is the
    recency column; nulls in it or in the score rank last.

    The pick is one ``min_by`` aggregate over a composite sort key, so each task
    keeps one candidate per group before the shuffle and a hot group costs no
    more than any other. Only an order column without a numeric or time type
    falls back to a window.
    """
    g = _keys(keys)
    o = order or ts
    o_desc, s_desc = _descending_key(anomalies, o), _descending_key(anomalies, score)
    if o_desc is None or s_desc is None:
        w = Window.partitionBy(*g).orderBy(F.col(o).desc(), F.col(score).desc(), F.col(tiebreak).asc())
        top = anomalies.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    else:
        sort_key = F.struct(F.col(o).isNull(), o_desc, F.col(score).isNull(), s_desc, F.col(tiebreak))
        row = F.struct(*[F.col(c) for c in anomalies.columns])
        top = anomalies.groupBy(*g).agg(F.min_by(row, sort_key).alias("_top")).select("_top.*")
    return top.withColumn(
        "report", F.concat(F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("---"), F.col(score).cast("string"))
    )


# Range codes for scores that are not finite; finite scores map to codes within
# +-262144 (log2 of the largest double is 1024, times the default resolution 256).
_NAN_RANGE, _POS_INF_RANGE, _NEG_INF_RANGE, _NULL_RANGE = -(2 ** 62), -(2 ** 62) + 1, 2 ** 62 - 1, 2 ** 62


def rank_within(rows: DataFrame, bucket: str, score: str = "score", tiebreak: str = "id",
                out: str = "score_rank", resolution: int = 256) -> DataFrame:
    """Number rows within each ``bucket``: score descending (nulls last), ties by ``tiebreak``.

    The numbering is exact, yet no bucket is sorted in one task as a whole. Each
    bucket is cut into score ranges by an order-preserving function of the score
    alone, ``-floor(signum(s) * log2(1 + |s|) * resolution)`` (NaN, infinities and
    nulls in ranges of their own, placed as the sort places them). Rows are
    numbered within ``(bucket, range)`` and offset by the row count of the ranges
    before them in their bucket. The count table holds one row per occupied range
    (a partial-aggregated hash aggregate), so only rows that share one score value
    share a task.
    """
    s = F.col(score).cast("double")
    level = F.floor(F.signum(s) * F.log2(F.lit(1.0) + F.abs(s)) * F.lit(float(resolution)))
    code = (F.when(s.isNull(), F.lit(_NULL_RANGE)).when(F.isnan(s), F.lit(_NAN_RANGE))
            .when(s == float("inf"), F.lit(_POS_INF_RANGE)).when(s == float("-inf"), F.lit(_NEG_INF_RANGE))
            .otherwise(-level).cast("bigint"))
    coded = rows.withColumn("_range", code)
    counts = coded.groupBy(bucket, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(bucket).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = coded.join(offsets, [bucket, "_range"], "inner")
    w = Window.partitionBy(bucket, "_range").orderBy(F.col(score).desc_nulls_last(), F.col(tiebreak).asc())
    return joined.withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("int")).drop("_range", "_off")


def rank_scores(scored: DataFrame, bucket_of, score: str = "score", tiebreak: str = "id",
                bucket: str = "bucket", out: str = "score_rank") -> DataFrame:
    """Order rows by time bucket, then score descending (nulls last), ties by ``tiebreak``."""
    return rank_within(scored.withColumn(bucket, bucket_of), bucket, score, tiebreak, out)


def batch_alerts(anomalies: DataFrame, batch: str = "file_key", keys=("service",), ts: str = "ts",
                 channel: str | None = None) -> DataFrame:
    """One alert per batch with any anomaly: count, first and last time, status, priority, description."""
    g = _keys(keys)
    alerts = anomalies.groupBy(batch, *g).agg(
        F.count(F.lit(1)).alias("n_anomalies"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
    alerts = alerts.select(
        batch, *g, "n_anomalies", "first_ts", "last_ts",
        F.lit("firing").alias("status"), F.lit("high").alias("priority"),
        F.format_string("%d anomalous points between %s and %s", F.col("n_anomalies"),
                        F.date_format("first_ts", "yyyy-MM-dd HH:mm:ss"),
                        F.date_format("last_ts", "yyyy-MM-dd HH:mm:ss")).alias("description"),
    )
    if channel is not None:
        alerts = alerts.withColumn("channel", F.coalesce(F.lit(channel), F.lit("alerts")))
    return alerts
