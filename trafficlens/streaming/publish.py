"""Publish the minutes of landed count files to a stream sink."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.plans.stores import minute_records
from trafficlens.sources import inbox as ib
from trafficlens.sources.tables import INBOX_LINES
from trafficlens.streaming.common import drop_stream


def start_minute_publisher(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                           **options: str) -> StreamingQuery:
    """Send every minute of the lines landing under ``source`` once, as ``key`` (its source) and ``value`` (the JSON record).

    ``sink`` is any streaming format with its ``options``, such as ``kafka`` or ``json``. The minutes already sent are
    kept at ``checkpoint``, one short entry each, so repeated lines and files delivered again send
    nothing, also after a restart. File sinks commit a batch as a whole; Kafka may repeat a batch that
    was cut off while it was sent.
    """
    records = minute_records(drop_stream(spark, source, INBOX_LINES, max_files_per_trigger))
    new = records.withColumn("key", ib.source_of(F.col("file_key"))).dropDuplicates(["key", "dateminute"])
    writer = new.select("key", F.col("record").alias("value")).writeStream.format(sink).options(**options)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
