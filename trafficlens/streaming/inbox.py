"""Inbox monitor: score each landed series file with a trained forest, flag, report, archive.

For every arriving file under ``inbox/`` or ``history/``: parse its ``ts,value`` lines, score
each point with the forest of its source and folder (features: the value rounded to 3
decimals), flag scores above the file's own mean + k population deviations, mark the file's
latest anomaly with a ``timestamp---score`` report, and archive the file's lines.
Cutoffs are per file, and all work is keyed by file, so results do not depend on
how files are grouped into micro-batches.

Two inputs: a stream of landed line drops (``inbox_lines`` rows) -- archived by
writing the processed lines to ``<output>/archive`` -- or raw CSV files, read with
``cleanSource='archive'`` so the file source itself moves processed files to an
archive folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators import detect, forest
from trafficlens.operators.series import prepare_features
from trafficlens.session import relative_key
from trafficlens.sources import inbox as ib
from trafficlens.sources.tables import INBOX_LINES
from trafficlens.streaming.common import default_checkpoint, drop_stream, read_batches, run_available, write_batch


SERIES = ["folder", "source"]


def series_points(lines: DataFrame) -> DataFrame:
    """The points of series files with their folder, source and forest features."""
    points, _ = ib.series_lines(lines)
    key = F.col("file_key")
    rows = prepare_features(points.withColumn("folder", ib.folder_of(key)).withColumn("source", ib.source_of(key)), ["value"])
    return rows.withColumn("id", F.concat_ws("#", "file_key", F.col("line_no").cast("string")))


def train_source_forests(lines: DataFrame, trees: int = 100, sample_size: int = 512, seed: int = 0) -> DataFrame:
    """One forest per source and folder, whose files may be on different scales.

    A leading ``training/`` in the file keys is ignored: such files stand for those of the folder below.
    """
    rows = series_points(lines.withColumn("file_key", F.regexp_replace("file_key", "^training/", "")))
    return forest.fit_cut_forest(rows.select(*SERIES, "id", "features"), "features", "id", keys=SERIES,
                                 trees=trees, sample_size=sample_size, seed=seed)


def score_files(lines: DataFrame, forests: DataFrame, k: float = 3.0) -> DataFrame:
    """Scored points of the series files in ``lines`` with per-file cutoff, flag and latest report."""
    rows = series_points(lines)
    # Each bucket gets a copy of its series' forest, which is larger than a day's files: one will do until a series is large.
    scored = forest.score_cut_forest(rows.select(*SERIES, "file_key", "line_no", "ts", "value", "id", "features"),
                                     forests, "features", "id", keys=SERIES, buckets=1)
    cut = detect.sigma_cutoffs(scored, ["file_key"], "score", k, 0)
    flagged = scored.join(cut, "file_key").withColumn("is_anomaly", F.col("score") > F.col("cutoff"))
    latest_w = Window.partitionBy("file_key").orderBy(F.col("ts").desc(), F.col("score").desc(), F.col("line_no"))
    anomalies = flagged.where("is_anomaly").withColumn("_r", F.row_number().over(latest_w))
    return anomalies.select(
        "source", "file_key", "line_no", "ts", "value", "score", "cutoff",
        (F.col("_r") == 1).alias("is_latest"),
        F.when(F.col("_r") == 1, F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("---"),
                                          F.col("score").cast("string"))).alias("report"),
    )


def start_inbox_monitor(spark: SparkSession, source: str, forests: DataFrame, output: str,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None, k: float = 3.0):
    out = output.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*[f.name for f in INBOX_LINES.fields]).persist()
        write_batch(score_files(lines, forests, k), f"{out}/anomalies", batch_id)
        write_batch(lines.where(ib.folder_of(F.col("file_key")).isin("inbox", "history")), f"{out}/archive", batch_id)
        lines.unpersist()

    stream = drop_stream(spark, source, INBOX_LINES, max_files_per_trigger)
    return stream.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "inbox-monitor")).trigger(
        availableNow=True).start()


def run_inbox_monitor(spark: SparkSession, source: str, forests: DataFrame, output: str,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(start_inbox_monitor(spark, source, forests, output, checkpoint, max_files_per_trigger))
    return read_batches(spark, f"{output.rstrip('/')}/anomalies")


def start_csv_file_monitor(spark: SparkSession, csv_dir: str, archive_dir: str, forests: DataFrame, output: str,
                           checkpoint: str | None = None, k: float = 3.0):
    """The same monitor over raw CSV files, ``inbox/<source>/...`` and ``history/<source>/...`` under ``csv_dir``.

    Processed files are moved to ``archive_dir``.
    """
    out = output.rstrip("/")
    raw = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
           .load(csv_dir).select(relative_key(csv_dir, spark).alias("file_key"),
                                 F.col("_metadata.file_modification_time").alias("landed_at"), "value"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_files(ib.file_lines(batch), forests, k), f"{out}/anomalies", batch_id)

    return raw.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "csv-monitor")).trigger(
        availableNow=True).start()
