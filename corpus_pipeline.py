"""Prepare a document corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` stores the result
of one and hands it to the next. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import byte_pairs, copies, mixing, near_copies, quality
from trafficlens.llm.common import fresh, read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; unlabelled corpora are scored by ``labels``."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    name = fresh(docs, "quality_score")
    return quality.score(docs, model, name=name).where(F.col(name) >= 0.3).drop(name)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of exact copies."""
    return copies.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source mixture, some left out and some repeated."""
    return mixing.mixed_rows(docs)


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids in place of the text, and whether they decode to the very same text."""
    coded = byte_pairs.encode_and_check(docs.select("doc_id", "source", "text"), byte_pairs.default_ranks())
    return coded.select(
        "doc_id",
        "source",
        (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        "coded.token_ids",
        F.coalesce("coded.exact", F.lit(True)).alias("exact"),
    )


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mix", mixed_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised training corpus made from the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
