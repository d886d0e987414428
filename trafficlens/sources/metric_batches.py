"""Metric batch files: Python-literal text -> one row per (file, metric, datapoint).

A batch file maps metric name -> ``{'Label', 'Datapoints': [...]}``; each point has a
``Timestamp`` written as ``datetime.datetime(y, mo, d, h, mi[, s[, us]][, tzinfo=...])``,
one of ``SampleCount``/``Sum``/``Average`` and ``Unit``. The text is never
evaluated: it is rewritten as JSON, with each datetime call as an integer array, which
``from_json`` reads with a declared schema. Files that are empty, cut off or followed by
further text are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.literals import JSON_OPTIONS, literal_to_json
from trafficlens.session import relative_key

POINT = T.StructType(
    [
        T.StructField("Timestamp", T.ArrayType(T.LongType())),
        T.StructField("SampleCount", T.DoubleType()),
        T.StructField("Sum", T.DoubleType()),
        T.StructField("Average", T.DoubleType()),
        T.StructField("Unit", T.StringType()),
    ]
)
METRIC = T.StructType(
    [
        T.StructField("Label", T.StringType()),
        T.StructField("Datapoints", T.ArrayType(POINT)),
    ]
)
BATCH = T.MapType(T.StringType(), METRIC)
END = "end of file"

POINT_COLUMNS = ["file_key", "service", "metric", "label", "ts", "sample_count", "sum", "average", "unit"]

RESPONSE_CODES = ("response-code-200", "response-code-4xx", "response-code-5xx")


def latest_file_versions(batches: DataFrame, key: str = "file_key", body: str = "body",
                         written: str = "written_at") -> DataFrame:
    """One row per file key: the body with the latest write time (exact repeats count once).

    A hash aggregate with map-side partial aggregation, so a file delivered many
    times is reduced before the shuffle.
    """
    return batches.groupBy(key).agg(
        F.max_by(F.struct(F.col(body).alias("body"), F.col(written).alias("written_at")),
                 F.struct(F.col(written), F.col(body))).alias("_v")
    ).select(F.col(key).alias("file_key"), "_v.body", "_v.written_at")


def read_metric_batch_files(spark: SparkSession, path: str, glob: str = "output.json") -> DataFrame:
    """Read batch files below ``path`` into ``(file_key, body, written_at)``, the landed table's columns.

    Spark leaves out files without a single byte.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path, wholetext=True)
    return files.select(relative_key(path, spark).alias("file_key"), F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").alias("written_at"))


def file_day(file_key: Column) -> Column:
    """The day in a file's name, as ``yyyy-MM-dd``; ``undated`` when it names none."""
    day = F.regexp_replace(F.regexp_extract(file_key, r"/(\d{8})T\d{6}", 1), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return F.when(day != "", day).otherwise("undated")


def service_of(file_key) -> "F.Column":
    """``metrics/<service>/output/...`` -> ``<service>``."""
    return F.regexp_extract(file_key, r"^metrics/([^/]+)/", 1)


def parse_batches(files: DataFrame) -> DataFrame:
    """Add ``parsed`` (map metric -> struct) to rows with ``file_key, body``; null when unparseable."""
    # Read as the first of two values: the second is only found in its place if the text is one whole value.
    both = F.concat(F.lit("["), literal_to_json(F.col("body")), F.lit(', {"%s": null}]' % END))
    files = files.withColumn("_values", F.from_json(both, T.ArrayType(BATCH), JSON_OPTIONS))
    whole = (F.size("_values") == 2) & F.map_contains_key(F.get("_values", 1), END)
    return files.withColumn("parsed", F.when(whole, F.get("_values", 0))).drop("_values")


def batch_points(batches: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse metric batch rows ``(file_key, body, written_at)``.

    Returns ``(points, quarantine)``: points with the columns in ``POINT_COLUMNS``
    and the quarantined file keys with a reason.
    """
    files = latest_file_versions(batches) if dedupe else batches.select("file_key", "body", "written_at")
    parsed = parse_batches(files)
    quarantine = parsed.where(F.col("parsed").isNull()).select(
        "file_key", "written_at",
        F.when(F.length(F.trim(F.col("body"))) == 0, F.lit("empty")).otherwise(F.lit("unparseable")).alias("reason"),
    )
    # explode_outer and a filter on its output keep the parse in one projection; a
    # filter on ``parsed`` itself would be pushed below it and parse each body again.
    metrics = parsed.select("file_key", F.explode_outer("parsed").alias("metric", "m")).where(
        F.col("metric").isNotNull()
    )
    points = metrics.select(
        "file_key", "metric", F.col("m.Label").alias("label"), F.explode("m.Datapoints").alias("p")
    )
    parts = F.col("p.Timestamp")
    sec = F.coalesce(F.get(parts, 5), F.lit(0)).cast("decimal(18,6)") + \
        F.coalesce(F.get(parts, 6), F.lit(0)).cast("decimal(18,6)") / F.lit(1_000_000)
    ts = F.try_make_timestamp(
        F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"), F.get(parts, 2).cast("int"),
        F.get(parts, 3).cast("int"), F.get(parts, 4).cast("int"), sec, F.lit("UTC"),
    )
    out = points.select(
        "file_key",
        service_of(F.col("file_key")).alias("service"),
        "metric",
        "label",
        ts.alias("ts"),
        F.col("p.SampleCount").alias("sample_count"),
        F.col("p.Sum").alias("sum"),
        F.col("p.Average").alias("average"),
        F.col("p.Unit").alias("unit"),
    )
    return out, quarantine


def select_metrics(points: DataFrame, names=RESPONSE_CODES, value: str = "sample_count") -> DataFrame:
    """Keep the named metrics' ``value`` column (``SampleCount`` by default) as ``value``."""
    return points.where(F.col("metric").isin(list(names)) & F.col(value).isNotNull()).select(
        "file_key", "service", "metric", "ts", F.col(value).alias("value")
    )
