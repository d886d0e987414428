"""Streaming random cut forest per source, with per-feature score explanations.

Each source keeps, in Spark's state store, one reservoir of points per tree. A
reservoir is a time-decayed weighted sample (Efraimidis and Spirakis, "Weighted
Random Sampling with a Reservoir", 2006): record ``s`` gets weight
``exp(s / time_decay)`` and key ``u ** (1 / weight)``, and each tree keeps the
``sample_size`` largest keys, so recent records are favoured. Records are
processed in arrival order (ties by record id); each is scored against the forest
built from the reservoirs as they stood at the last refresh point (every
``refresh`` records), then offered to every reservoir. Reservoir draws are seeded
by (source, record sequence) and tree building by (source, refresh point), so for
input read in arrival order the output does not depend on how records fall into
micro-batches, and a replay repeats it. Re-sent minutes are dropped (the first
arrival wins) and late minutes are scored on arrival.

State per source: reservoirs (trees x sample_size x features), their keys, the
refresh snapshot, the record counter and the minutes seen recently -- a few MB
at 100 trees of 256 points.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from trafficlens.operators.forest import build_stacked, score_stacked
from trafficlens.sources import records as rc
from trafficlens.sources.tables import INGEST_RECORDS
from trafficlens.streaming.common import default_checkpoint, drop_stream, read_batches, run_available, write_batch

FEATURES = ("dateminute", "weekday_id", "number_of_requests")
FEATURE_NAMES = ("dateminute", "weekdayId", "numberOfRequests")

EXPLANATION = T.ArrayType(T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("contribution", T.DoubleType()),
    T.StructField("direction", T.StringType()),
]))

SCORED = T.StructType([
    T.StructField("partition_key", T.StringType()),
    T.StructField("dateminute", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("arrival_at", T.TimestampType()),
    T.StructField("number_of_requests", T.LongType()),
    T.StructField("weekday_id", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("explanation", EXPLANATION),
])

STATE = T.StructType([T.StructField("blob", T.BinaryType())])


class SourceForest:
    """The per-source streaming forest state and its update rule."""

    def __init__(self, key: str, trees: int, sample_size: int, dims: int, time_decay: float, refresh: int,
                 seed: int):
        self.key_seed = zlib.crc32(key.encode())
        self.trees, self.sample_size, self.dims = trees, sample_size, dims
        self.time_decay, self.refresh, self.seed = time_decay, refresh, seed
        self.points = np.zeros((trees, sample_size, dims))
        self.keys = np.full((trees, sample_size), -np.inf)
        self.snapshot = None
        self.snapshot_keys = None
        self.counter = 0
        self.snapshot_at = 0
        self.seen = np.zeros(0, dtype=np.int64)
        self._forest = None

    # -- persistence --
    def dumps(self) -> bytes:
        buf = io.BytesIO()
        np.savez_compressed(buf, points=self.points, keys=self.keys,
                            counter=np.array([self.counter, self.snapshot_at]),
                            seen=self.seen,
                            snapshot=self.snapshot if self.snapshot is not None else np.zeros((0,)),
                            snapshot_keys=self.snapshot_keys if self.snapshot_keys is not None else np.zeros((0,)))
        return buf.getvalue()

    def loads(self, blob: bytes) -> None:
        z = np.load(io.BytesIO(blob))
        self.points, self.keys = z["points"], z["keys"]
        self.counter, self.snapshot_at = int(z["counter"][0]), int(z["counter"][1])
        self.seen = z["seen"]
        self.snapshot = z["snapshot"] if z["snapshot"].size else None
        self.snapshot_keys = z["snapshot_keys"] if z["snapshot_keys"].size else None

    # -- forest --
    def forest(self):
        if self._forest is None and self.snapshot is not None:
            samples = [self.snapshot[t][np.isfinite(self.snapshot_keys[t])] for t in range(self.trees)]
            samples = [smp for smp in samples if len(smp)]
            rng = np.random.default_rng([self.seed, self.key_seed, self.snapshot_at])
            self._forest = (build_stacked(samples, rng)[0], np.arange(len(samples))) if samples else None
        return self._forest

    def take_snapshot(self) -> None:
        self.snapshot = self.points.copy()
        self.snapshot_keys = self.keys.copy()
        self.snapshot_at = self.counter
        self._forest = None

    def next_due(self) -> int:
        """The record count of the next rebuild: 2, 4, 8, ... at first, then every multiple of ``refresh``."""
        n = self.counter
        return (n // self.refresh + 1) * self.refresh if n >= self.refresh else min(max(2, 1 << n.bit_length()), self.refresh)

    def due(self) -> bool:
        """Whether the forest is to be rebuilt before the next record."""
        n = self.counter
        return n % self.refresh == 0 if n >= self.refresh else n >= 2 and n & (n - 1) == 0

    def offer(self, x: np.ndarray) -> None:
        """Offer the next records to every reservoir, which keeps those with the largest keys."""
        counts = range(self.counter, self.counter + len(x))
        u = np.array([np.random.default_rng([self.seed, self.key_seed, n, 7]).random(self.trees) for n in counts])
        log_keys = np.log(np.maximum(u, 1e-300)) * np.exp(-np.array(counts) / self.time_decay)[:, None]
        keys = np.hstack([self.keys, log_keys.T])
        best = np.argpartition(keys, len(x), axis=1)[:, len(x):]
        tree, new = np.nonzero(best >= self.sample_size)
        points = np.take_along_axis(self.points, np.minimum(best, self.sample_size - 1)[:, :, None], axis=1)
        points[tree, new] = x[best[tree, new] - self.sample_size]
        self.keys, self.points = np.take_along_axis(keys, best, axis=1), points
        self.counter += len(x)

    def process(self, batch: pd.DataFrame) -> list[dict]:
        """Score and absorb a batch. Records between two refresh points share one forest,
        so they are scored, and then offered to the reservoirs, together."""
        out: list[dict] = []
        batch = batch.sort_values(["arrival_at", "record_id"])
        batch = batch[~(batch["dateminute"].duplicated() | batch["dateminute"].isin(self.seen))]
        # One number per minute of the source's life: about 4 MB a year before compression.
        self.seen = np.union1d(self.seen, batch["dateminute"].to_numpy(np.int64))
        points = batch[list(FEATURES)].to_numpy(np.float64)
        done = 0
        while done < len(batch):
            if self.due():
                self.take_snapshot()
            x = points[done : done + self.next_due() - self.counter]
            forest = self.forest()
            scores, explanations = [None] * len(x), [[] for _ in x]
            if forest:
                score, high, low = score_stacked(*forest, x, attribution=True)
                scores = score.tolist()
                explanations = [
                    [{"feature": name, "contribution": value, "direction": "HIGH" if up else "LOW"}
                     for name, value, up in zip(FEATURE_NAMES, *parts)]
                    for parts in zip((high + low).tolist(), (high >= low).tolist())]
            rows = batch.iloc[done : done + len(x)]
            for i, row in enumerate(rows.itertuples(index=False)):
                out.append({"dateminute": int(row.dateminute), "seq": self.counter + i + 1, "record_id": row.record_id,
                            "arrival_at": row.arrival_at, "number_of_requests": int(row.number_of_requests),
                            "weekday_id": int(row.weekday_id), "score": scores[i], "explanation": explanations[i]})
            self.offer(x)
            done += len(x)
        return out


def minute_rows(records: DataFrame) -> DataFrame:
    """Decoded, valid per-minute rows of a record stream (no cross-row dedupe: the state does it)."""
    decoded = rc.decode_compressed_records(records)
    rec = F.from_json(F.col("text"), rc.MINUTE_RECORD)
    rows = decoded.where(F.col("result") == "Ok").select("partition_key", "record_id", "arrival_at",
                                                          rec.alias("r"))
    dm_text, n_text, wd_text = F.col("r.dateminute"), F.col("r.numberOfRequests"), F.col("r.weekdayId")
    from trafficlens.functions import timefn

    typed = rows.select(
        "partition_key", "record_id", "arrival_at",
        F.when(dm_text.rlike(r"^\d{12}$"), dm_text.try_cast("bigint")).alias("dateminute"),
        F.when(n_text.rlike(r"^-?\d{1,18}$"), n_text.try_cast("bigint")).alias("number_of_requests"),
        F.when(wd_text.rlike(r"^-?\d{1,9}$"), wd_text.try_cast("int")).alias("weekday_id"),
    )
    valid = timefn.dateminute_ts(F.col("dateminute")).isNotNull()
    return typed.where(valid & F.col("number_of_requests").isNotNull() & F.col("weekday_id").isNotNull())


def score_stream(rows: DataFrame, trees: int = 100, sample_size: int = 256, time_decay: float = 100000.0,
                 shingle: int = 1, refresh: int = 256, seed: int = 0) -> DataFrame:
    """Stateful scoring of a per-minute row stream, one forest per ``partition_key``.

    A source's first two records come before any forest: their score is null. A minute
    that is sent again, however late, is not scored again.
    """
    if shingle != 1:
        raise ValueError("only shingle size 1 is supported")
    dims = len(FEATURES)

    def update(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        source = str(key[0])
        forest = SourceForest(source, trees, sample_size, dims, time_decay, refresh, seed)
        if state.exists:
            forest.loads(bytes(state.get[0]))
        batch = pd.concat(list(chunks), ignore_index=True)
        out = forest.process(batch)
        state.update((forest.dumps(),))
        if out:
            frame = pd.DataFrame(out).astype({"score": "float64"})
            frame.insert(0, "partition_key", source)
            yield frame[[f.name for f in SCORED.fields]]

    return rows.groupBy("partition_key").applyInPandasWithState(
        update, SCORED, STATE, "append", GroupStateTimeout.NoTimeout)


def start_forest_scores(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, **params):
    """Decode the record stream, score it per source and append scores per micro-batch."""
    out = output.rstrip("/")
    scored = score_stream(minute_rows(drop_stream(spark, source, INGEST_RECORDS, max_files_per_trigger)), **params)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/scores", batch_id)

    return scored.writeStream.outputMode("append").foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint or default_checkpoint(out, "stream-forest")).trigger(
        availableNow=True).start()


def run_forest_scores(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, **params) -> DataFrame:
    run_available(start_forest_scores(spark, source, output, checkpoint, max_files_per_trigger, **params))
    return read_batches(spark, f"{output.rstrip('/')}/scores", SCORED)


def explain_scores(scored: DataFrame) -> DataFrame:
    """One row per scored record and feature: contribution and HIGH/LOW direction."""
    return scored.select("partition_key", "dateminute", "seq", "score",
                         F.inline("explanation")).select(
        "partition_key", "dateminute", "seq", "score", "feature", "contribution", "direction")


def explanation_json(scored: DataFrame) -> DataFrame:
    """The explanation rendered as the JSON text stored with scored records."""
    as_map = F.map_from_entries(F.transform("explanation", lambda e: F.struct(
        e["feature"], F.struct(e["contribution"].alias("ATTRIBUTION_SCORE"),
                               e["direction"].alias("DIRECTIONALITY")))))
    return scored.withColumn("ANOMALY_EXPLANATION", F.to_json(as_map))
