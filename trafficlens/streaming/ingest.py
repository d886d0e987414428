"""Stream of compressed ingest records: decode per micro-batch, quarantine failures.

Each batch's decoded rows go to ``<output>/decoded/batch=<id>`` and failed records
to ``<output>/quarantine/batch=<id>``; the checkpoint assigns every input file to
exactly one batch and a retried batch overwrites its own folder, so a restart
never emits a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources import records as rc
from trafficlens.sources.tables import INGEST_RECORDS
from trafficlens.streaming.common import default_checkpoint, drop_stream, read_batches, run_available, write_batch


def start_decoder(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None):
    out = output.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = rc.decode_compressed_records(batch).persist()
        write_batch(decoded, f"{out}/decoded", batch_id)
        write_batch(decoded.where(F.col("result") != "Ok"), f"{out}/quarantine", batch_id)
        write_batch(rc.delivery_summary(decoded), f"{out}/summary", batch_id)
        decoded.unpersist()

    stream = drop_stream(spark, source, INGEST_RECORDS, max_files_per_trigger)
    return stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "ingest-decoder")).trigger(
        availableNow=True).start()


def run_decoder(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(start_decoder(spark, source, output, checkpoint, max_files_per_trigger))
    return read_batches(spark, f"{output.rstrip('/')}/decoded")
