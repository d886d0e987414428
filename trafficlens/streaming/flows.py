"""Streaming per-minute flow counts as flow-log files arrive.

Input: a stream of landed drops, each holding whole flow-log files as lines
``(file_key, line_no, line, landed_at)``. Each micro-batch applies the batch
rules (NODATA files, integer start), adds its per-minute counts to the counter
table's previous version, and forwards the raw data lines to a second sink. Any
lateness is accepted: a late record adds to its own minute. Because counts are
sums, the final table does not depend on how files are grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.plans.flows import count_per_minute
from trafficlens.sources.tables import FLOW_LOG_LINES
from trafficlens.streaming.common import (VersionedTable, default_checkpoint, drop_stream, run_available,
                                          write_batch)

COUNTS = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("minute_key", T.StringType()),
    T.StructField("n", T.LongType()),
])


def merge_counts(previous: DataFrame, increments: DataFrame) -> DataFrame:
    """Running counts: previous totals plus this batch's increments, per minute."""
    both = previous.select("minute", "n").unionByName(increments.select("minute", "n"))
    return both.groupBy("minute").agg(F.sum("n").cast("bigint").alias("n")).select(
        "minute", timefn.minute_key_of(F.col("minute")).alias("minute_key"), "n")


def start_minute_counter(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the counting stream; returns the ``StreamingQuery``.

    Writes ``<output>/counts`` (versioned counter table), ``<output>/raw_lines``
    (forwarded data lines) and ``<output>/quarantine`` (lines without an integer start).
    """
    out = output.rstrip("/")
    table = VersionedTable(f"{out}/counts", COUNTS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_key", "line_no", "line", "landed_at").persist()
        counts, quarantine = count_per_minute(lines)
        table.write(merge_counts(table.read(spark, before=batch_id), counts), batch_id)
        write_batch(lines.where(F.col("line_no") >= 1), f"{out}/raw_lines", batch_id)
        write_batch(quarantine, f"{out}/quarantine", batch_id)
        lines.unpersist()

    stream = drop_stream(spark, source, FLOW_LOG_LINES, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "minute-counter"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_minute_counter(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now and return the counter table's latest state."""
    run_available(start_minute_counter(spark, source, output, checkpoint, max_files_per_trigger))
    return VersionedTable(f"{output.rstrip('/')}/counts", COUNTS).read(spark)
