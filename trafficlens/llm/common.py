"""Helpers shared by the corpus operators: stored intermediate tables, byte texts and bounded bitmaps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import delete_folder, scratch_path

# Words are runs of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _written(frames: tuple[DataFrame, ...], path: str) -> DataFrame:
    spark = frames[0].sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        for df in frames:
            df.write.mode("append").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frames[0].schema).parquet(path)


def stored(df: DataFrame, name: str, *more: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read the table instead of recomputing it, and it outlives any executor.
    What was shuffled to make it is deleted as soon as it is written, not when the driver next
    collects its garbage, so a job of many steps holds the shuffled data of one at a time.
    The rows of ``more`` are added one frame after the other: a step cut into several frames
    holds the shuffled data of one of them only.
    """
    return _written((df, *more), scratch_path(df.sparkSession, name))


@contextmanager
def stored_for_now(df: DataFrame, name: str, *more: DataFrame) -> Iterator[DataFrame]:
    """As ``stored``, but the table is deleted at the end of the ``with`` block.

    Whatever is made of it must be stored within the block.
    """
    path = scratch_path(df.sparkSession, name)
    try:
        yield _written((df, *more), path)
    finally:
        delete_folder(path, df.sparkSession)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df``, stored with a number for each row, and the name of that column.

    Rows that share a key, or have none, can then be told apart.
    """
    row = fresh(df, "row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def lower_ascii(column) -> F.Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""
    pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over the 64-bit range (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Bitmap:
    """A fixed-size set of hash slots: what was put in is always found, other values rarely.

    It has ``2 ** bits`` slots whatever the number of values, so it may be broadcast. As it
    fills, more foreign values are let through; callers check those exactly afterwards.
    """

    SLICE = 32768

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.bits = words, bits

    @classmethod
    def of(cls, hashes: DataFrame, column: str, bits: int = 25) -> Bitmap:
        """Gather the slots of an evenly spread 64-bit column; the driver gets ``2 ** bits / 8`` bytes at most."""
        slot = F.shiftrightunsigned(F.col(column), 64 - bits)
        rows = (
            hashes.where(F.col(column).isNotNull())
            .select(F.floor(slot / cls.SLICE).cast("long").alias("slice"), (slot % cls.SLICE).alias("bit"))
            .groupBy("slice")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
            .collect()
        )
        words = np.zeros(2**bits // 8, np.uint8)
        for row in rows:
            at = row["slice"] * cls.SLICE // 8
            words[at : at + cls.SLICE // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
        return cls(words, bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.astype(np.uint64) >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
