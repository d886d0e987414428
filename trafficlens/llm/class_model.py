"""Text likelihood by a class-based bigram model with exchange clustering.

A word's probability is that of its class after the previous word's class, times that of
the word within its class. The most frequent words are clustered first: exchange clustering
moves one after another to the class that raises the likelihood of the corpus most, until a
sweep moves none. Every other word then joins the class that best explains the classes
before and after it. Words are told apart by hash slots; only words that share one of
``SLOTS`` share their class for that reason.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.common import read_table, stored, texts_as_bytes

END = b""  # stands for the end of a text; no word is empty
WORDS, CLASSES, SLOTS = 1279, 48, 1 << 24
# The most frequent words' counts go to every task; the others' are joined.
COUNTED_WORDS = 1 << 18
FLUSH = 500_000


def slots_of(words: list[bytes]) -> np.ndarray:
    return (np.fromiter(map(crc32, words), np.uint32, len(words)) % SLOTS).astype(np.int32)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``, with its slot; each text ends with ``END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array(slots_of(words)), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "slot", "count"])

        for batch in batches:
            for data in texts_as_bytes(batch.column(0)):
                counts.update(data.lower().split())
                counts[END] += 1
                if len(counts) > FLUSH:
                    yield rows()
                    counts.clear()
        yield rows()

    parts = texts.select("text").mapInArrow(run, "word binary, slot int, count long")
    return parts.groupBy("word", "slot").agg(F.sum("count").alias("count"))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 10) -> np.ndarray:
    """The class of each item, from how often item a is followed by item b."""

    def h(x):
        return x * np.log(np.maximum(x, 1))

    items = len(pairs)
    of = np.arange(items) % classes
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for i in range(items):
            old, loop = of[i], pairs[i, i]
            right, left = after[i].copy(), before[i].copy()
            right[old] -= loop
            left[old] -= loop
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= loop
            # What the likelihood gains if the item joins each class.
            gain = (h(table + right) - h(table)).sum(1) + (h(table.T + left) - h(table.T)).sum(1)
            d = table.diagonal()
            gain += h(d + right + left + loop) - h(d + right) - h(d + left) + h(d)
            for sums, own in ((table.sum(1), right.sum() + loop), (table.sum(0), left.sum() + loop)):
                gain -= h(sums + own) - h(sums)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += loop
            if new != old:
                of[i], moved = new, moved + 1
                after[:, old] -= pairs[:, i]
                after[:, new] += pairs[:, i]
                before[:, old] -= pairs[i]
                before[:, new] += pairs[i]
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """Lookup tables of bounded size; ``counts`` holds how often each word occurs."""

    ids: dict[bytes, int]
    known: np.ndarray  # occurrences of the most frequent words
    classes: np.ndarray  # the class of each slot
    follows: np.ndarray  # log10 probability of a class after a class
    sizes: np.ndarray  # log10 of a class's occurrences and words, with one for unseen words
    tokens: int
    distinct: int
    counts: DataFrame | None

    def __getstate__(self):
        return self.__dict__ | {"counts": None}


def coded(texts: DataFrame) -> DataFrame:
    """Each text as the packed slots of its words and its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in texts_as_bytes(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([slots_of([*data.lower().split(), END]).tobytes()], pa.binary())], ["slots"])

    return texts.select("text").mapInArrow(run, "slots binary")


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The slots of each batch of texts in a row; a text begins after an end."""
    for batch in batches:
        yield np.frombuffer(b"".join([slots_of([END]).tobytes(), *batch.column(0).to_pylist()]), np.int32)


def pair_counts(texts: DataFrame, named: np.ndarray, names: np.ndarray, size: int, rest: int) -> np.ndarray:
    """How often each name follows each: ``names`` of the slots ``named``, ``rest`` for all others, each below ``size``.

    At most ``size`` squared sums reach the driver, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = np.full(SLOTS, rest, np.int16)
        name[named] = names
        total = np.zeros(size * size, np.int64)
        for chain in _chains(batches):
            chain = name[chain].astype(np.int64)
            total += np.bincount(chain[:-1] * size + chain[1:], minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "count"])

    sums = texts.mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(size * size)
    table[sums["pair"].to_numpy()] = sums["count"].to_numpy()
    return table.reshape(size, size)


def joined_classes(texts: DataFrame, core: np.ndarray, classes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots outside ``core`` and the class that each joins.

    It is the likeliest one, given the classes before and after each occurrence. ``classes`` has
    those of the core slots and, at its end, that of all other words, which holds until they have their own.
    """
    smooth = steps + 0.1
    # How well each class explains a neighbour's class: first those before it, then those after it.
    fit = np.vstack([np.log(smooth / smooth.sum(1, keepdims=True)), np.log(smooth / smooth.sum(1, keepdims=True)).T])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = np.full(SLOTS, classes[-1], np.int8)
        of[core] = classes[:-1]
        free = np.ones(SLOTS, bool)
        free[core] = False
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            key, count = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            held.clear()
            columns = [(key // (2 * CLASSES)).astype(np.int32), (key % (2 * CLASSES)).astype(np.int32), count]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "side", "count"])

        for chain in _chains(batches):
            chain = chain.astype(np.int64)
            before, after = chain[:-1], chain[1:]
            held.append((after * 2 * CLASSES + of[before])[free[after]])
            held.append((before * 2 * CLASSES + CLASSES + of[after])[free[before]])
            if sum(map(len, held)) > 8 * FLUSH:
                yield rows()
        yield rows()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column(1)
            table = np.zeros((len(batch), 2 * CLASSES))
            at = np.repeat(np.arange(len(batch)), np.diff(sides.offsets.to_numpy()))
            values = sides.flatten()
            table[at, values.field("side").to_numpy()] = values.field("count").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.argmax(table @ fit, axis=1).astype(np.int8))], ["slot", "class"])

    sums = texts.mapInArrow(neighbours, "slot int, side int, count long").groupBy("slot", "side").agg(F.sum("count").alias("count"))
    sides = sums.groupBy("slot").agg(F.collect_list(F.struct("side", "count")).alias("sides"))  # at most 2 * CLASSES entries
    found = sides.mapInArrow(choose, "slot int, class byte").toArrow()  # at most SLOTS rows of 5 bytes
    return found["slot"].to_numpy(), found["class"].to_numpy()


def train(texts: DataFrame) -> ClassModel:
    """Learn the model from the column ``text``; every text and word counts."""
    counts = stored(word_counts(texts), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != END, F.desc("count"), "word").limit(COUNTED_WORDS).toArrow()
    top = sorted(zip(top["word"].to_pylist(), top["count"].to_pylist(), strict=True), key=lambda r: (r[0] != END, -r[1], r[0]))
    ids = {word: i for i, (word, _) in enumerate(top)} or {END: 0}
    known = np.array([c for _, c in top] or [0])

    codes = stored(coded(texts), "coded-texts")
    core = np.unique(slots_of(list(ids)[:WORDS]))
    size = len(core) + 1
    pairs = pair_counts(codes, core, np.arange(len(core)), size, len(core))
    start = exchange(pairs)
    member = np.eye(CLASSES)[start]
    slots, chosen = joined_classes(codes, core, start, member.T @ pairs @ member)
    # A word never seen is taken for one of the class that most words joined.
    usual = int(np.bincount(chosen, minlength=CLASSES).argmax()) if len(chosen) else int(start[-1])
    classes = np.full(SLOTS, usual, np.int8)
    classes[core], classes[slots] = start[:-1], chosen

    named = np.concatenate([core, slots])
    steps = pair_counts(codes, named, classes[named], CLASSES, usual)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.bincount(classes[b.column(0).to_numpy()], minlength=CLASSES) for b in batches), np.zeros(CLASSES, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(total)], ["class", "words"])

    members = np.zeros(CLASSES)
    for of, n in counts.select("slot").mapInArrow(words, "class int, words long").groupBy("class").agg(F.sum("words")).collect():
        members[of] = n
    general = (steps.sum(0) + 1) / (steps.sum() + CLASSES)
    follows = (steps + 10 * general) / (steps.sum(1, keepdims=True) + 10)
    return ClassModel(ids, known, classes, np.log10(follows), np.log10(steps.sum(0) + members + 1), tokens, distinct, counts)


def score(df: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each text, its end included, by the class model and by word counts alone.

    Returns per row ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score``. Null and empty texts consist of their end.
    """
    base = np.log10(model.tokens + model.distinct + 1)
    seen = np.append(np.log10(model.known + 1), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for data in texts_as_bytes(batch.column(1)):
                words = [*data.lower().split(), END]
                found = np.fromiter((model.ids.get(w, -1) for w in words), np.int64, len(words))
                classes = model.classes[slots_of(words)]
                log = seen[found].sum()
                value = model.follows[np.r_[classes[-1], classes[:-1]], classes].sum() - model.sizes[classes].sum()
                rare = Counter([words[i] for i in np.flatnonzero(found < 0)])
                known = int(((found >= 0) & (model.known[found] > 0)).sum())
                out.append((row, len(words), known, log - len(words) * base, value + log, list(rare), list(rare.values())))
                row += 1
            columns = list(zip(*out, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)

    names = ["key", "row", "n_tokens", "n_known", "base", "value", "rare", "times"]
    kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, row long, n_tokens long, n_known long, base double, value double, rare array<binary>, times array<long>"
    rows = stored(df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema), "text-scores")
    # Counts of the words outside the lookup table add to both scores alike.
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    rare = rare.join(model.counts.select("word", "count"), "word").groupBy("row")
    rare = rare.agg(F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("log"), F.sum("times").alias("more"))
    log, more = F.coalesce("log", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return rows.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + more).alias("n_known"), (F.col("base") + log).alias("base_score"), (F.col("value") + log).alias("score")
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of six sevenths of them; the rest shows how it does on new text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(documents.where(~held_out))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
