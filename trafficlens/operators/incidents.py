"""Neighbouring anomalies joined into incidents, and how many series each incident hit at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import timefn


def join_neighbours(flagged: DataFrame, key: str = "service", freq: str = "5min") -> DataFrame:
    """Longest runs of flagged points of one series and ``direction`` that follow each other at ``freq``.

    ``flagged`` has ``ts``, ``value``, ``expected`` and ``direction``, one row per series and time. The peak is
    the point farthest from its expected value, to six decimals, the earliest of equal ones. ``excess`` is
    negative for ``low`` incidents.
    """
    step = timefn.freq_micros(freq)
    place = F.row_number().over(Window.partitionBy(key, "direction").orderBy("ts")).cast("bigint")
    # Time minus place in the series is the same for all points of a run and later for every further run.
    run = F.unix_micros("ts") - place * F.lit(step)
    gap = F.col("value") - F.col("expected")
    farthest = F.struct(F.round(F.abs(gap), 6), -F.unix_micros("ts"))
    incidents = flagged.withColumn("_run", run).groupBy(key, "direction", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_points"),
        F.max_by(F.struct("ts", "value"), farthest).alias("_peak"), F.sum(gap).alias("excess"))
    return incidents.select(key, "start_ts", "end_ts", "direction", "n_points", F.col("_peak.ts").alias("peak_ts"), F.col("_peak.value").alias("peak_value"), "excess")


def count_overlaps(incidents: DataFrame, key: str = "service", freq: str = "5min", out: str = "n_services") -> DataFrame:
    """Add the number of series, its own included, with an incident of the same direction at one of its times.

    These are the series that are in an incident when it starts, and those whose first one since then starts
    before it ends. Both are counted per time and span, never per pair of incidents, so an incident
    of all series costs no more than others. ``incidents`` is read several times, so it should be stored.
    """
    every = F.expr(f"interval {timefn.freq_micros(freq) // 1_000_000} seconds")
    times = F.explode(F.sequence("start_ts", "end_ts", every)).alias("ts")
    active = incidents.select("direction", times).groupBy("direction", F.col("ts").alias("start_ts")).agg(F.count("*").alias("_active"))
    before = F.lag("end_ts").over(Window.partitionBy(key, "direction").orderBy("start_ts")).alias("before")
    starts = incidents.select("direction", F.col("start_ts").alias("ts"), before).groupBy("direction", "ts", "before").agg(F.count("*").alias("n"))
    starts = starts.groupBy("direction", "ts").agg(F.collect_list(F.struct("before", "n")).alias("_starts"))  # at most one for each earlier time

    spans = incidents.select("direction", "start_ts", "end_ts").distinct()
    new = F.filter("_starts", lambda s: s["before"].isNull() | (s["before"] < F.col("start_ts")))
    joined = F.aggregate(new, F.lit(0).cast("bigint"), lambda total, s: total + s["n"])
    later = spans.select("*", times).where("ts > start_ts").join(starts, ["direction", "ts"])
    later = later.groupBy("direction", "start_ts", "end_ts").agg(F.sum(joined).alias("_later"))
    counts = spans.join(active, ["direction", "start_ts"]).join(later, ["direction", "start_ts", "end_ts"], "left")
    counts = counts.select("direction", "start_ts", "end_ts", (F.col("_active") + F.coalesce("_later", F.lit(0))).alias(out))
    return incidents.join(counts, ["direction", "start_ts", "end_ts"]).select(*incidents.columns, out)
