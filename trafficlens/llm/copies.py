"""Exact duplicates by composable polynomial fingerprints.

A text is read in chunks. The chunk with bytes c_1..c_n has the fingerprint
sum(c_i * B^(n-i)) mod p, and two neighbouring pieces combine as
H(a + b) = H(a) * B^len(b) + H(b), so chunks are hashed side by side whatever the
text's length. Texts with equal fingerprints are then compared chunk by chunk, and the
few whose fingerprints agree by chance are told apart by their content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.common import Bitmap, mixed, numbered, read_table, stored, texts_as_bytes

CHUNK = 1 << 16
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1220703125)


def _powers(base: int, prime: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], np.uint64)


POWERS = [_powers(base, prime) for base, prime in zip(BASES, PRIMES, strict=True)]


def combine(left: int, right: int, right_length: int, part: int) -> int:
    """The fingerprint of two joined pieces from theirs; ``part`` picks the base and prime."""
    return (left * pow(BASES[part], right_length, PRIMES[part]) + right) % PRIMES[part]


def fingerprint(data: bytes) -> int:
    """A 62-bit fingerprint of a text's bytes: two polynomial hashes side by side."""
    # Bytes count from 1, so leading zero bytes change the value; no sum of a chunk exceeds 2^56.
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    whole = len(values) // CHUNK * CHUNK
    tail, found = values[whole:], 0
    for part, powers in enumerate(POWERS):
        total = 0
        for h in values[:whole].reshape(-1, CHUNK) @ powers if whole else ():
            total = combine(total, int(h) % PRIMES[part], CHUNK, part)
        total = combine(total, int(tail @ powers[CHUNK - len(tail) :]) % PRIMES[part], len(tail), part)
        found = found << 31 | total
    return found


def _hashed(df: DataFrame, text: str, schema: str, rows, columns: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows(batch)

    return df.select(*columns, F.col(text).alias("text")).mapInArrow(run, schema)


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", hasher=fingerprint) -> DataFrame:
    """Per row: its key, fingerprint, length in bytes and SHA-256 of the text with A-Z lower-cased."""

    def rows(batch):
        found = [(hasher(d), len(d), hashlib.sha256(d).hexdigest()) for d in (t.lower() for t in texts_as_bytes(batch.column(1)))]
        prints, lengths, digests = zip(*found, strict=True) if found else ((), (), ())
        columns = [batch.column(0), pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "print", "length", "digest"])

    kind = df.schema[key].dataType.simpleString()
    return _hashed(df, text, f"key {kind}, print long, length long, digest string", rows, [F.col(key).alias("key")])


def _chunks(df: DataFrame, text: str, wanted: Bitmap, hasher) -> DataFrame:
    """The chunks of the texts whose fingerprint may be shared."""

    def rows(batch):
        for data in texts_as_bytes(batch.column(0)):
            data = data.lower()
            value = hasher(data)
            if wanted.holds(mixed(np.array([value])))[0]:
                parts = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
                n = len(parts)
                columns = [[value] * n, [len(data)] * n, list(range(n)), parts]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["print", "length", "part", "chunk"])

    return _hashed(df, text, "print long, length long, part int, chunk binary", rows, [])


def _slots(rows: DataFrame) -> Bitmap:
    """A bitmap of fingerprints; they are mixed first so that they spread over its slots."""

    def mix(batches):
        for batch in batches:
            values = mixed(batch.column(0).to_numpy(zero_copy_only=False)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values)], ["slot"])

    return Bitmap.of(rows.select("print").mapInArrow(mix, "slot long"), "slot")


def copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text", hasher=fingerprint) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z, and name the row that stays.

    Returns one row per input row: ``key``, ``keep_id`` (the group's largest key),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty, and all empty
    texts are one group. Rows that repeat the largest key are all marked as kept, since
    the key cannot tell them apart; a null key is below every other.
    """
    prints = stored(fingerprints(df, key, text, hasher), "fingerprints")
    shared = prints.groupBy("print", "length").agg(F.count("*").alias("n")).where("n > 1")
    chunks = _chunks(df, text, _slots(shared), hasher)
    # Equal chunks collapse before the shuffle, so a huge group of copies costs one copy per task.
    unlike = stored(
        chunks.groupBy("print", "length", "part").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
        .where("a != b").select("print", "length").distinct(),
        "unlike",
    )
    group = ["print", "length"]
    if not unlike.isEmpty():
        # Different texts with one fingerprint: the digest splits them.
        prints = prints.join(unlike.withColumn("unlike", F.lit(True)), group, "left")
        prints = prints.withColumn("variant", F.when(F.col("unlike"), F.col("digest")).otherwise("")).drop("unlike")
        group = [*group, "variant"]
    groups = prints.groupBy(*group).agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return prints.join(groups, group, "left").select(
        F.col("key").alias(key),
        F.coalesce("keep_id", "key").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("key").eqNullSafe(F.coalesce("keep_id", "key")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df`` for each different text, the one with the largest key; rows with null or repeated keys count too."""
    rows, row = numbered(df)
    own = F.struct(F.col(key).alias("key"), F.col(row).alias("row"))
    groups = copy_groups(rows.select(own.alias("own"), F.col(text).alias("text")), "own")
    dropped = groups.where(~F.col("kept")).select(F.col("own.row").alias(row))
    return rows.join(dropped, row, "left_anti").select(df.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return copy_groups(read_table(spark, root, "documents"))
