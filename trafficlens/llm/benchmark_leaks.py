"""Find benchmark passages in training texts and cut them out.

Both sides are read as words in lower case. The runs of ``width`` words of every benchmark item
go into a hash set of fixed size, which every task gets; each task slides windows of the same
widths over its texts and keeps those that the set holds. Their words are then compared with
the items' own, so a hash alone never counts as a find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.common import Bitmap, fresh, mixed, numbered, read_table, stored, texts_as_bytes

WIDTH = 10
BLOCK_BYTES = 1 << 20
# Digits, letters and everything beyond ASCII; all bytes of a character beyond ASCII are 0x80 or more.
WORD_BYTES, OTHER_BYTE = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
WORD_CHARS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a lower-cased text, a stretch of about ``size`` bytes at a time."""
    start = 0
    while start < len(data):
        cut = OTHER_BYTE.search(data, start + size)
        end = cut.start() if cut else len(data)
        yield WORD_BYTES.findall(data, start, end)
        start = end


def _hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    runs = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    return mixed(runs)


def item_windows(items: DataFrame, key: str, text: str, width: int = WIDTH) -> DataFrame:
    """``item``, ``width``, ``words`` and ``hash`` of each run of words; an item shorter than a run is one whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, data in zip(batch.column(0), texts_as_bytes(batch.column(1)), strict=True):
                words = [w for block in word_blocks(data.lower()) for w in block]
                size = min(width, len(words))
                hashes = _windows(_hashes(words), size) if size else np.zeros(0, np.uint64)
                joined = [b" ".join(words[i : i + size]) for i in range(len(hashes))]
                columns = [pa.array([item.as_py()] * len(hashes), pa.string()), pa.array([size] * len(hashes), pa.int32()),
                           pa.array(joined, pa.binary()), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item", "width", "words", "hash"])

    texts = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return texts.mapInArrow(run, "item string, width int, words binary, hash long")


def candidates(data: bytes, widths: list[int], known: Bitmap) -> tuple[int, list[tuple[int, int, bytes]]]:
    """How many words a text has, and the place, width and words of its windows that ``known`` holds."""
    found: list[tuple[int, int, bytes]] = []
    reach = max(widths, default=1) - 1
    count, words, hashes = 0, [], np.zeros(0, np.uint64)
    for block in word_blocks(data.lower()):
        kept = len(words) - min(reach, len(words))
        # The last words of the stretch before open the windows that run on into this one.
        words, hashes = words[kept:] + block, np.concatenate([hashes[kept:], _hashes(block)])
        old = len(words) - len(block)
        for width in widths:
            first = max(0, old - width + 1)
            for i in np.flatnonzero(known.holds(_windows(hashes[first:], width))) + first:
                found.append((count - old + int(i), width, b" ".join(words[i : i + width])))
        count += len(block)
    return count, found


def leaks(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
          item_text: str = "text", width: int = WIDTH) -> DataFrame:
    """What each text shares with the benchmark's items.

    A word is hit if it lies in a run of ``width`` words that an item has too; an item of fewer words
    counts where it occurs whole. Returns one row per row of ``df``, repeated keys included: ``key``,
    ``n_words``, ``n_hit``, ``spans`` (``start`` and ``end`` of the shared runs in words from 0, the end
    not included; they overlap) and ``items`` (the keys of the items, as sorted strings). Null and
    wordless texts share nothing; an item with a null key hits words but is not listed.
    """
    windows = stored(item_windows(items, item_key, item_text, width), "item-windows")
    widths = [r["width"] for r in windows.select("width").distinct().collect()]  # 1 to width
    known = Bitmap.of(windows, "hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            counts, found = [], []
            for data in texts_as_bytes(batch.column(1)):
                count, held = candidates(data, widths, known)
                counts.append(count)
                found.append([{"at": at, "width": size, "words": words} for at, size, words in held])
            rows = pa.array(range(row, row + len(counts)), pa.int64())
            row += len(counts)
            kind = pa.list_(pa.struct([("at", pa.int32()), ("width", pa.int32()), ("words", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, pa.array(counts, pa.int64()), pa.array(found, kind)], ["key", "row", "n_words", "found"])

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, row long, n_words long, found array<struct<at: int, width: int, words: binary>>"
    rows = stored(df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema), "scanned-texts")

    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("found.width")).alias("end"))
    found = rows.select("row", F.inline("found")).alias("found").join(windows.select("item", "words"), "words")
    found = found.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached"))
    covered = F.aggregate(
        "spans", none,
        lambda sum, s: F.struct((sum.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, sum.reached))).alias("n"), F.greatest(sum.reached, s.end).alias("reached")),
        lambda sum: sum.n.cast("long"),
    )
    return rows.join(found, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def cut(text: str, spans: list) -> str:
    """The text without the given spans of words and what stands between their words."""
    places = [m.span() for m in WORD_CHARS.finditer(text)]
    rest, done = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        rest.append(text[done : max(done, places[start][0])])
        done = max(done, places[end - 1][1])
    return "".join(rest) + text[done:]


def without_leaks(df: DataFrame, items: DataFrame, text: str = "text", whole: bool = False, **columns) -> DataFrame:
    """The rows of ``df`` with the spans that benchmark items share cut out, or without the rows that hold any.

    Spans that overlap or touch are cut as one. Every row is judged by its own text, so null and
    repeated keys lose nothing.
    """
    rows, row = numbered(df)
    runs = fresh(rows, "spans")
    found = leaks(rows, items, row, text, **columns).where("n_hit > 0").select(row, F.col("spans").alias(runs))
    clean = rows.join(found, row, "left_anti").select(df.columns)
    if whole:
        return clean

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    return clean.union(rows.join(found, row).withColumn(text, rest(text, runs)).select(df.columns))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and a digest of the items they come from."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
