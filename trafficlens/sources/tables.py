"""Declared schemas of the raw landing tables and a reader that applies them.

Each table is stored as Parquet at ``<root>/<name>.parquet``. Reading with a
declared schema keeps the plan stable when files drift and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficlens.session import ensure_utc

FLOW_LOG_LINES = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

METRIC_BATCHES = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

ARRIVAL_EVENTS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_STREAM_RECORD = [
    T.StructField("record_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
]
INGEST_RECORDS = T.StructType(list(_STREAM_RECORD))
SCORED_DELIVERIES = T.StructType(list(_STREAM_RECORD))

COUNTER_PUTS = T.StructType(
    [
        T.StructField("put_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("put_at", T.TimestampType()),
        T.StructField("item", T.StringType()),
    ]
)

INBOX_LINES = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BUCKET_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "flow_log_lines": FLOW_LOG_LINES,
    "metric_batches": METRIC_BATCHES,
    "arrival_events": ARRIVAL_EVENTS,
    "ingest_records": INGEST_RECORDS,
    "scored_deliveries": SCORED_DELIVERIES,
    "counter_puts": COUNTER_PUTS,
    "inbox_lines": INBOX_LINES,
    "inbox_training_lines": INBOX_LINES,
    "bucket_objects": BUCKET_OBJECTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``root`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
