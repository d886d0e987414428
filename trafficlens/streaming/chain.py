"""The flow scoring chain: flow-log files -> closed minute counts -> forest scores and
explanations -> per-second ranking, as four queries with their own checkpoints.

1. ``increments``: each micro-batch of whole flow-log files is counted per account and
   minute (file rules as in the batch job) and appended.
2. ``closed``: the increments stream, with a watermark on the minute, is summed in append
   mode, so each minute is emitted once, after the watermark passes it. At the end of a
   finite input a mark beyond the last minute closes those still open. Records that arrive
   after their minute was closed are counted in the ``late`` table.
3. ``scores``: closed minutes are scored by the stateful streaming forest of their account
   (features minute number, weekday, count) with per-feature explanations.
4. ``ranked``: scores are ranked, highest first, within each second in which the last file
   of their minute arrived. Only the days that a micro-batch touches are ranked anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.sources import flow_logs as fl
from trafficlens.sources.tables import FLOW_LOG_LINES
from trafficlens.sinks.snapshots import SnapshotTable
from trafficlens.streaming.common import default_checkpoint, drop_stream, run_available, write_batch
from trafficlens.streaming.forest import SCORED, score_stream
from trafficlens.streaming.scores import RANKED, rerank_touched

COUNTS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("arrival_at", T.TimestampType()),
])
RANKED_MINUTES = T.StructType([
    *RANKED.fields,
    T.StructField("number_of_requests", T.LongType()),
    T.StructField("weekday_id", T.IntegerType()),
    SCORED["explanation"],
])


def account_counts(lines: DataFrame) -> DataFrame:
    """Records per account and minute of whole flow-log files, and when the last of them arrived."""
    data = fl.data_lines(lines).where(F.col("start").isNotNull())
    per_file = data.groupBy("file_key", fl.minute_of(F.col("start")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("arrival_at"))
    counted = per_file.join(fl.nodata_files(lines), "file_key", "left_anti")
    account = F.regexp_extract("file_key", r"^flowlogs/([^/]+)/", 1).alias("account")
    return counted.groupBy(account, "minute").agg(F.sum("n").alias("n"), F.max("arrival_at").alias("arrival_at"))


def _close_all(spark: SparkSession, path: str, watermark: str) -> None:
    """Append an empty count so far beyond the last minute that the watermark passes all others."""
    last = spark.read.schema(COUNTS).parquet(path).where("n > 0").agg(F.max("minute").alias("minute")).where("minute is not null")
    beyond = F.col("minute") + F.expr(f"interval {watermark}") + F.expr("interval 1 minute")
    mark = last.select(F.lit("").alias("account"), beyond.alias("minute"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("timestamp").alias("arrival_at"))
    mark.write.mode("append").parquet(f"{path}/batch=-1")


def run_chain(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
              max_files_per_trigger: int | None = None, watermark: str = "1 day", finish: bool = True,
              **forest_params) -> DataFrame:
    """Run the four stages over everything available now; returns the ranked table.

    ``watermark`` is how far behind the newest minute a record may arrive and still count:
    flow records start up to six hours before their file, and files arrive hours late. With
    ``finish`` the input is taken as complete and its last minutes are closed; leave them open
    when more will come.
    """
    out = output.rstrip("/")
    ckpt = (checkpoint or default_checkpoint(out, "flow-chain")).rstrip("/")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(account_counts(batch), f"{out}/increments", batch_id)

    lines = drop_stream(spark, source, FLOW_LOG_LINES, max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(count_batch).option(
        "checkpointLocation", f"{ckpt}/increments").trigger(availableNow=True).start())
    if finish:
        _close_all(spark, f"{out}/increments", watermark)

    increments = spark.readStream.schema(COUNTS).parquet(f"{out}/increments")
    closed = increments.withWatermark("minute", watermark).groupBy("account", "minute").agg(
        F.sum("n").alias("n"), F.max("arrival_at").alias("arrival_at")).where("n > 0")
    run_available(closed.writeStream.outputMode("append").format("parquet").option("path", f"{out}/closed").option(
        "checkpointLocation", f"{ckpt}/closed").trigger(availableNow=True).start())
    late_counts(spark, out).write.mode("overwrite").parquet(f"{out}/late")

    minutes = spark.readStream.schema(COUNTS).parquet(f"{out}/closed")
    rows = minutes.select(
        F.col("account").alias("partition_key"),
        F.date_format("minute", "yyyyMMddHHmm").cast("bigint").alias("dateminute"),
        F.col("n").alias("number_of_requests"),
        timefn.weekday_id(F.col("minute")).cast("int").alias("weekday_id"),
        F.concat_ws("/", "account", timefn.minute_key_of(F.col("minute"))).alias("record_id"),
        "arrival_at",
    )
    run_available(score_stream(rows, **forest_params).writeStream.outputMode("append").format("parquet").option(
        "path", f"{out}/scores").option("checkpointLocation", f"{ckpt}/scores").trigger(availableNow=True).start())

    table = SnapshotTable(f"{out}/ranked", RANKED_MINUTES)

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.date_trunc("second", "arrival_at")
        rows = batch.select(
            bucket.alias("bucket"), "record_id", "partition_key", "dateminute", "number_of_requests", "weekday_id",
            F.col("score").alias("anomaly_score"), "explanation", "arrival_at", F.date_format(bucket, "yyyy-MM-dd").alias("day"))
        rerank_touched(table, rows, batch_id)

    scores = spark.readStream.schema(SCORED).parquet(f"{out}/scores")
    run_available(scores.writeStream.foreachBatch(rank_batch).option(
        "checkpointLocation", f"{ckpt}/ranked").trigger(availableNow=True).start())
    return table.read(spark).select(
        "bucket", "score_rank", "partition_key", "dateminute", "number_of_requests", "weekday_id",
        F.col("anomaly_score").alias("score"), "explanation")


def late_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per account and minute up to the last closed one, the records that came after it was closed."""
    key = ["account", "minute"]
    counted = spark.read.schema(COUNTS).parquet(f"{output}/increments").groupBy(*key).agg(F.sum("n").alias("counted"))
    closed = spark.read.schema(COUNTS).parquet(f"{output}/closed")
    last = closed.agg(F.max("minute")).first()[0]
    missed = F.col("counted") - F.coalesce("n", F.lit(0))
    return counted.join(closed, key, "left").where((F.col("minute") <= F.lit(last)) & (missed > 0)).select(*key, missed.alias("n"))
