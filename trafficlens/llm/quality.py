"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so has every chosen pair of features.
The tables are learned by boosting: round after round, each feature in turn gets a
shallow tree fitted to what the others leave unexplained, and its leaf values are added
to the feature's table. A text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.common import read_table, texts_as_bytes

FEATURES = (
    "words", "word_length", "long_words", "distinct_words", "top_word", "short_words",
    "upper", "digits", "marks", "beyond_ascii", "marked_ends", "line_words", "distinct_lines", "distinct_pairs",
)
BINS, PAIR_BINS, PAIRS = 32, 8, 6
TRAINING_ROWS = 20_000

# Kinds of bytes: 1 upper-case letter, 2 digit, 3 mark, 4 part of a character beyond ASCII.
KINDS = np.zeros(256, np.uint8)
KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 4
KINDS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'"]] = 3


def features(data: bytes) -> list[float]:
    """What a text looks like, from its whole bytes; every feature of an empty text is 0."""
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = Counter(words)
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=5)
    ends = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        np.log1p(n), lengths.mean(), (lengths > 20).mean(), len(counts) / n**0.9, max(counts.values()) / n, (lengths <= 3).mean(),
        kinds[1] / size, kinds[2] / size, kinds[3] / size, kinds[4] / size, (KINDS[ends] == 3).mean(),
        np.log1p(n / len(lines)), len(set(lines)) / len(lines), len(set(zip(words, words[1:], strict=False))) / max(1, n - 1),
    ]


def _split(gradients: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> tuple[int, float]:
    """The cut of a histogram that explains most of the gradients, and its gain."""
    g, w = np.cumsum(gradients), np.cumsum(weights)
    gains = g**2 / (w + penalty) + (g[-1] - g) ** 2 / (w[-1] - w + penalty) - g[-1] ** 2 / (w[-1] + penalty)
    at = int(np.argmax(gains[:-1])) if len(gains) > 1 else 0
    return at + 1, float(gains[at])


def shallow_tree(gradients: np.ndarray, weights: np.ndarray, depth: int = 2, penalty: float = 1.0) -> np.ndarray:
    """The leaf value of each bin after cutting a histogram ``depth`` times over, along any of its axes."""
    cuts = [(*_split(gradients.sum(rest), weights.sum(rest)), axis) for axis in range(gradients.ndim) if gradients.shape[axis] > 1
            for rest in [tuple(a for a in range(gradients.ndim) if a != axis)]]
    at, gain, axis = max(cuts, key=lambda c: c[1], default=(0, 0.0, 0))
    if depth == 0 or gain <= 1e-9:
        return np.full(gradients.shape, gradients.sum() / (weights.sum() + penalty))
    parts = zip(np.split(gradients, [at], axis), np.split(weights, [at], axis), strict=True)
    return np.concatenate([shallow_tree(g, w, depth - 1, penalty) for g, w in parts], axis)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables: one table per feature and one per interacting pair."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self._bins(rows)
        total = self.start + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1) -> AdditiveModel:
        """Learn the tables from features and 0/1 labels; with no rows, every score is 0.5."""
        rows = rows.reshape(-1, len(FEATURES))
        if not len(rows):
            return cls([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(BINS)] * len(FEATURES), [], [])
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges], [], [])
        bins = model._bins(rows)
        total = np.full(len(rows), model.start)

        def boost(cells: np.ndarray, table: np.ndarray) -> None:
            chance = 1 / (1 + np.exp(-total))
            histogram = [np.bincount(cells, x, table.size).reshape(table.shape) for x in (labels - chance, chance * (1 - chance))]
            step = rate * shallow_tree(*histogram)
            table += step
            np.add(total, step.ravel()[cells], out=total)

        for _ in range(rounds):
            for cells, table in zip(bins, model.tables, strict=True):
                boost(cells, table)
        # Pairs are ranked by what a tree over both features would still explain.
        coarse, rest = bins * PAIR_BINS // BINS, labels - 1 / (1 + np.exp(-total))
        shape = (PAIR_BINS, PAIR_BINS)

        def gain(pair: tuple[int, int]) -> float:
            cells = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]]
            sums, sizes = np.bincount(cells, rest, PAIR_BINS**2).reshape(shape), np.bincount(cells, minlength=PAIR_BINS**2).reshape(shape)
            return float((shallow_tree(sums, sizes.astype(float)) ** 2 * sizes).sum())

        model.pairs = sorted(combinations(range(len(FEATURES)), 2), key=gain, reverse=True)[:PAIRS]
        model.pair_tables = [np.zeros(shape) for _ in model.pairs]
        for _ in range(rounds // 2):
            for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
                boost(coarse[a] * PAIR_BINS + coarse[b], table)
        return model


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, held_out: int | None = 0, key: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents, picked by a hash of their key.

    Labels whose key has ``crc32 mod 5 == held_out`` are left for tests; null labels are skipped.
    """
    known = labels.where("quality is not null").select(F.col(key).alias("key"), F.col("quality").alias("label"))
    if held_out is not None:
        known = known.where(F.crc32(F.col("key").cast("string")) % 5 != held_out)
    # The sample's size is fixed, so the join may broadcast it and the driver may hold its features.
    sample = F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(rows))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(data) for data in texts_as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1).cast(pa.float64())], ["features", "label"])

    found = texts.mapInArrow(run, "features array<double>, label double").toArrow()
    values = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    order = np.lexsort(values.T)
    return AdditiveModel.fit(values[order], found["label"].to_numpy()[order])


def score(df: DataFrame, model: AdditiveModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add each text's probability of being good; null and empty texts are scored alike.

    A column already called ``name`` is replaced.
    """
    kept = [f for f in df.schema.fields if f.name.lower() != name.lower()]
    at = df.columns.index(text)
    keep = [i for i, f in enumerate(df.schema.fields) if f in kept]
    names = [f.name for f in kept] + [name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(data) for data in texts_as_bytes(batch.column(at))]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(model.scores(rows))], names)

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out to judge the scores by."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, root, "labels"))
    return score(documents, model, name="score").select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )
