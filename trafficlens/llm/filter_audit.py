"""What each text filter removes in every order of application.

Which filters a document fails decides which of the filters' subsets it survives. These are the
bits of one 32-bit word, its row of the truth table: bit s is set if no filter of subset s removes
it. Added up bit by bit over the documents of a part, the words give the survivors of every
subset, and with them each order's steps without a further look at the documents. The words
are added many at a time by carry-save adders: three words become one of sums and one of carries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.common import read_table, stored, texts_as_bytes

FILTERS = "ABCDE"  # short, repetitive, shouting, marked up, copied
SUBSETS = 1 << len(FILTERS)
CAPITALS, MARKS, LATER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))
# SURVIVES[m] is the word of a document that fails the filters whose bits are set in m.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & m) for m in range(SUBSETS)], np.uint32)


def failed(data: bytes) -> int:
    """The first four filters that a text fails, as bits: it has under 200 words, under half of them
    are different, over 2% of its characters are capitals, or it holds one of ``#$%&*|``."""
    words = data.split()
    chars = len(data.translate(None, LATER_BYTES))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * chars, len(data.translate(None, MARKS)) < len(data)
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def failures(df: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``key``, ``part`` and ``fails``, the filters that each row fails as bits.

    A row is a copy if a smaller key has the very same text; null counts as empty, for texts and for
    parts. A null key is no copy, nor is anything a copy of it alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(failed(data), hashlib.sha256(data).digest()) for data in texts_as_bytes(batch.column(2))]
            fails, digests = zip(*found, strict=True) if found else ((), ())
            columns = [batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "part", "fails", "digest"])

    kind = df.schema[key].dataType.simpleString()
    texts = df.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text"))
    rows = stored(texts.mapInArrow(run, f"key {kind}, part string, fails int, digest binary"), "failed-filters")
    first = rows.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = F.when(F.col("key") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, "digest", "left").select("key", "part", (F.col("fails") + copied).alias("fails"))


def survivors(rows: DataFrame) -> DataFrame:
    """Per ``part`` the column ``subsets``: for each subset of the filters, how many rows survive it (``n``),
    and how many of them are ``good`` and ``toxic``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            codes = parts.indices.to_numpy()
            words, good, toxic = SURVIVES[batch.column(1).to_numpy()], *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            order = np.argsort(codes, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else ():
                counts = [positional_counts(w) for w in (words[at], words[at[good[at]]], words[at[toxic[at]]])]
                columns = [[parts.dictionary[int(codes[at[0]])].as_py()] * SUBSETS, np.arange(SUBSETS, dtype=np.int32), *counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "subset", "n", "good", "toxic"])

    sums = rows.select("part", "fails", "good", "toxic").mapInArrow(run, "part string, subset int, n long, good long, toxic long")
    sums = sums.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    return sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("subsets"))


def audit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``labels`` marks rows by ``quality`` and ``toxic`` (1 or not); a row counts as marked if any of its key's
    labels says so. Returns per ``part``, ``filter_order`` and ``step`` the rows ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but were gone), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the filter removes over all
    orders. An empty table has no parts and gives no rows.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failures(df, key, text, part).join(marks, "key", "left")
    counts = survivors(rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))

    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = counts.select("part", "subsets", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))

    def bits(letters):
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumns({"own": bits(F.col("filter")), "before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))})
    at = lambda subset: F.col("subsets")[subset]
    before, after = at(F.col("before")), at(F.col("before") + F.col("own"))
    removed = before["n"] - after["n"]
    steps = steps.select(
        "part", "filter_order", "step", "filter", after["n"].alias("kept"), removed.alias("removed"),
        (at(F.lit(0))["n"] - at(F.col("own"))["n"] - removed).alias("redundant"),
        (at(SUBSETS - 1 - F.col("own"))["n"] - at(F.lit(SUBSETS - 1))["n"]).alias("unique_fails"),
        (before["good"] - after["good"]).alias("good_lost"), (before["toxic"] - after["toxic"]).alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five common text filters remove from each source of the documents, in all 120 orders."""
    return audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
