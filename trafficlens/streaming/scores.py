"""Streams over scored deliveries: keyed storage with per-batch counts, and per-second ranking.

Both keep their tables partitioned by day and rewrite only the days a micro-batch
touches, so the cost of a batch follows its own size, not the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.operators import detect
from trafficlens.sinks.snapshots import SnapshotTable
from trafficlens.sources import records as rc
from trafficlens.sources.tables import SCORED_DELIVERIES
from trafficlens.streaming.common import default_checkpoint, drop_stream, run_available, write_batch

DAY = T.StructField("day", T.StringType())
RANKED = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("dateminute", T.LongType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("arrival_at", T.TimestampType()),
    T.StructField("score_rank", T.IntegerType()),
    DAY,
])


def delivery_store(spark: SparkSession, output: str) -> SnapshotTable:
    """The table of delivered scores, by day."""
    parsed = rc.parse_scored_records(spark.createDataFrame([], SCORED_DELIVERIES)).drop("result")
    return SnapshotTable(f"{output.rstrip('/')}/store", T.StructType([*parsed.schema.fields, DAY]))


def start_delivery_store(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Parse each batch; upsert Ok rows by (partition_key, dateminute), latest arrival wins;
    write per-batch delivered/failed counts and the failed records."""
    out = output.rstrip("/")
    store = delivery_store(spark, out)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rc.parse_scored_records(batch).persist()
        ok = parsed.where(F.col("result") == "Ok").drop("result").withColumn(
            "day", F.coalesce(F.date_format(timefn.dateminute_ts(F.col("dateminute")), "yyyy-MM-dd"),
                              F.lit("unknown")))
        store.upsert(ok, ["partition_key", "dateminute"], ["arrival_at", "record_id"], batch_id)
        summary = parsed.groupBy("batch_id").agg(F.count_if(F.col("result") == "Ok").alias("n_delivered"),
                                                 F.count_if(F.col("result") != "Ok").alias("n_failed"))
        write_batch(summary, f"{out}/summary", batch_id)
        write_batch(parsed.where(F.col("result") != "Ok").select("record_id", "batch_id", "partition_key"),
                    f"{out}/failed", batch_id)
        parsed.unpersist()

    stream = drop_stream(spark, source, SCORED_DELIVERIES, max_files_per_trigger)
    return stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "delivery-store")).trigger(
        availableNow=True).start()


def rank_rows(rows: DataFrame) -> DataFrame:
    """Rank rows within each second of arrival: score descending, nulls last, ties by record id."""
    return detect.rank_within(rows, "bucket", score="anomaly_score", tiebreak="record_id")


def start_ranked_scores(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None):
    """Store Ok rows ranked per second of arrival, re-ranking only the buckets a batch touches."""
    out = output.rstrip("/")
    table = SnapshotTable(f"{out}/ranked", RANKED)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ok = rc.parse_scored_records(batch).where(F.col("result") == "Ok")
        rows = ok.select(
            F.date_trunc("second", "arrival_at").alias("bucket"), "record_id", "partition_key", "dateminute",
            "anomaly_score", "arrival_at",
        ).withColumn("day", F.date_format("bucket", "yyyy-MM-dd"))
        rerank_touched(table, rows, batch_id)

    stream = drop_stream(spark, source, SCORED_DELIVERIES, max_files_per_trigger)
    return stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "ranked-scores")).trigger(
        availableNow=True).start()


def rerank_touched(table: SnapshotTable, rows: DataFrame, batch_id: int) -> None:
    """Add the micro-batch's ``rows`` to the ranked table and rank anew the days they fall in."""
    days = table.touched(rows)
    if days:
        merged = table.read(rows.sparkSession, days, batch_id).drop("score_rank").unionByName(rows.drop("score_rank"))
        table.replace(rank_rows(merged.dropDuplicates(["record_id"])), days, batch_id)


def run_ranked_scores(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(start_ranked_scores(spark, source, output, checkpoint, max_files_per_trigger))
    return SnapshotTable(f"{output.rstrip('/')}/ranked", RANKED).read(spark).select(
        "bucket", "score_rank", "record_id", "partition_key", "dateminute", "anomaly_score")


def run_delivery_store(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(start_delivery_store(spark, source, output, checkpoint, max_files_per_trigger))
    return delivery_store(spark, output).read(spark)
