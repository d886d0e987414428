"""Byte-level BPE: texts to token ids and back.

Token ids are kept packed as little-endian unsigned 32-bit integers in one binary
column, the layout that training shards use: a batch moves between Spark and the
tokenizer without a Python object per token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trafficlens.llm.common import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# No match of SPLIT_PATTERN runs on from a visible character into a blank, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")
PIECE_CHARS = 1 << 16


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (under 1 MB), read on the driver and shipped to the workers."""
    with open(path, "rb") as file:
        return file.read()


_encodings: dict[int, tiktoken.Encoding] = {}


def encoding_of(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer for a rank file, built once per worker process."""
    key = hash((ranks, pattern))
    if key not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def pieces(text: str, length: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text into pieces of about ``length`` characters where no token can span the cut."""
    start = 0
    while len(text) - start > length:
        cut = SAFE_CUT.search(text, start + length)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    return np.concatenate([np.asarray(encoding.encode_ordinary(piece), "<u4") for piece in pieces(text)])


def _with_converted(df: DataFrame, source: str, target: str, convert, kind: T.DataType = T.BinaryType()) -> DataFrame:
    """Add column ``target``, ``convert`` of each value of ``source`` (null stays null)."""
    kept = [c for c in df.columns if c.lower() != target.lower() or c == source]
    frame = df.select(*[F.col(f"`{c}`") for c in kept])
    names = [c for c in kept if c.lower() != target.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (None if v is None else convert(v) for v in (x.as_py() for x in batch.column(kept.index(source))))
            made = pa.array(values, to_arrow_type(kind))
            yield pa.RecordBatch.from_arrays([batch.column(kept.index(c)) for c in names] + [made], [*names, target])

    fields = [f for f in frame.schema.fields if f.name in names]
    return frame.mapInArrow(run, T.StructType([*fields, T.StructField(target, kind)]))


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of each text.

    Special tokens do not exist here: their spellings are ordinary text. A null text has
    null ids, an empty one has none. A column already named ``ids`` is replaced.
    """
    return _with_converted(df, text, ids, lambda value: token_ids(value, encoding_of(ranks)).tobytes())


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes that packed token ids stand for; a cut-off id list may end inside a character."""

    def convert(value: bytes) -> bytes:
        return encoding_of(ranks).decode_bytes(np.frombuffer(value, "<u4").tolist())

    return _with_converted(df, ids, decoded, convert)


def encode_and_check(df: DataFrame, ranks: bytes, text: str = "text", coded: str = "coded") -> DataFrame:
    """Add a struct of the packed ``token_ids`` of each text and ``exact``, whether they decode to the very same text.

    One worker does both, so a task holds the tokenizer once. A null text has a null struct.
    """

    def convert(value: str) -> dict:
        encoding = encoding_of(ranks)
        ids = token_ids(value, encoding)
        return {"token_ids": ids.tobytes(), "exact": encoding.decode_bytes(ids.tolist()) == value.encode()}

    kind = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("exact", T.BooleanType())])
    return _with_converted(df, text, coded, convert, kind)


def default_ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of ids and decoded bytes."""
    ranks = default_ranks()
    texts = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = encode(texts, ranks).drop("text")
    return decode(coded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
