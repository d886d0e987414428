"""Ten-minute request bucket objects: one request per line, timed by the object key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import timefn
from trafficlens.session import relative_key


def read_bucket_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``.bucket`` objects under ``path`` as ``(object_key, size, last_modified, body)``."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.bucket").text(path, wholetext=True)
    )
    return raw.select(
        relative_key(path, spark).alias("object_key"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("last_modified"),
        F.col("value").alias("body"),
    )


def line_count(body: Column) -> Column:
    """Number of lines: newline characters, plus one for a non-empty unterminated last line."""
    newlines = F.length(body) - F.length(F.regexp_replace(body, "\n", ""))
    tail = F.when((F.length(body) > 0) & ~body.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return (newlines + tail).cast("bigint")


def count_per_file(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``.bucket`` objects -> ``(counts, quarantine)``.

    ``counts``: ``object_key, site, ts, n_requests`` for keys with a valid time;
    ``quarantine``: ``.bucket`` keys whose time part is missing or invalid.
    """
    buckets = objects.where(F.col("object_key").endswith(".bucket"))
    timed = buckets.select(
        "object_key",
        F.split(F.col("object_key"), "/").getItem(0).alias("site"),
        timefn.path_timestamp(F.col("object_key")).alias("ts"),
        line_count(F.col("body")).alias("n_requests"),
    )
    return timed.where(F.col("ts").isNotNull()), timed.where(F.col("ts").isNull()).select("object_key")
