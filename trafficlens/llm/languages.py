"""The language of web pages from text, markup, address and host together.

Bayes' rule adds up the evidence: how likely the visible text is in each language, how often
pages of a language declare what this page declares, and how common the language is on its
host. Few pages on a host say little, so a host's shares lean on those of its address suffix,
and these on all pages. A page never counts as evidence for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.common import read_table, stored, texts_as_bytes

GRAMS = 1 << 14
# Neighbouring grams repeat each other's evidence, so a text counts as this many at most.
MOST_GRAMS = 100
LEAN = 5.0
TAG = re.compile(r"<!--.*?-->|<(/?)([a-zA-Z]\w*+)[^<>]*+>", re.S)
UNCOMMENTED_TAG = re.compile(r"<(/?)([a-zA-Z]\w*+)[^<>]*+>")
HIDDEN = {"script", "style", "nav", "footer", "aside", "template"}


def visible_text(html: str) -> str:
    """The text outside tags, comments, code and navigation."""
    parts, at, hidden = [], 0, None
    # Beyond the last end of a comment, looking for one from every start would take quadratic time.
    commented = html.rfind("-->") + 3 if "-->" in html else 0
    for tag in chain(TAG.finditer(html, 0, commented), UNCOMMENTED_TAG.finditer(html, commented)):
        if hidden is None:
            parts.append(html[at : tag.start()])
        name = (tag[2] or "").lower()
        if hidden is None and not tag[1] and name in HIDDEN:
            hidden = name
        elif hidden == name and tag[1]:
            hidden = None
        at = tag.end()
    return " ".join([*parts, html[at:] if hidden is None else ""])


def gram_counts(data: bytes) -> np.ndarray:
    """How often each hashed three-byte run occurs in a text."""
    codes = np.frombuffer(b" " + data.lower() + b" ", np.uint8).astype(np.int64)
    return np.bincount((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % GRAMS, minlength=GRAMS)


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each gram in them, from ``text`` and ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, data in zip(batch.column(1).to_pylist(), texts_as_bytes(batch.column(0)), strict=True):
                totals[lang] = totals.get(lang, 0) + gram_counts(data)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "gram", "count"])

    known = texts.where("text is not null and lang is not null").select("text", "lang")
    rows = known.mapInArrow(run, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    langs = sorted(rows["lang"].unique())
    table = np.ones((len(langs), GRAMS))
    np.add.at(table, (np.searchsorted(langs, rows["lang"]), rows["gram"].to_numpy(int)), rows["count"].to_numpy(float))
    return langs, np.log(table / table.sum(1, keepdims=True))


def identify(pages: DataFrame, langs: list[str], table: np.ndarray, key: str = "page_id") -> DataFrame:
    """The likeliest language of each page and its probability, from ``url`` and ``html``.

    Null or empty pages are judged by their host and suffix; with no languages to choose from,
    ``lang`` is null.
    """
    if not langs:
        return pages.select(key, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            logs = []
            for html in batch.column(1).to_pylist():
                counts = gram_counts(visible_text(html or "").encode())
                logs.append((table @ counts * min(1, MOST_GRAMS / max(1, counts.sum()))).tolist())
            rows = pa.array(range(row, row + len(logs)), pa.int64())
            row += len(logs)
            yield pa.RecordBatch.from_arrays([rows, batch.column(0), *batch.columns[2:], pa.array(logs, pa.list_(pa.float64()))], names)

    names = ["row", "key", "host", "suffix", "declared", "logs"]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    declared = F.lower(F.coalesce(F.regexp_extract("html", r"""(?i)<html[^<>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")))
    parts = pages.select(F.col(key).alias("key"), "html", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"))
    kind = pages.schema[key].dataType.simpleString()
    read = stored(parts.mapInArrow(run, f"row long, key {kind}, host string, suffix string, declared string, logs array<double>"), "pages")

    # What each page's text alone says, one row per language.
    top = F.array_max("logs")
    weights = F.transform("logs", lambda x: F.exp(x - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    said = read.select("row", "key", "host", "suffix", "declared", F.posexplode("logs").alias("at", "log"), weights.alias("w"), total.alias("total"))
    said = said.select("row", "key", "host", "suffix", "declared", "at", "log", (F.get("w", F.col("at")) / F.col("total")).alias("p"))

    def shares(*by: str) -> DataFrame:
        return said.groupBy(*by, "at").agg(F.sum("p").alias("_".join(["sum", *by])), F.count("*").alias("_".join(["n", *by])))

    for by in ((), ("suffix",), ("host",), ("declared",)):
        said = said.join(shares(*by), [*by, "at"])
    others = lambda name: F.greatest(F.col(name) - F.col("p"), F.lit(0.0))
    everywhere = (others("sum") + 1) / (F.col("n") - 1 + len(langs))
    on_suffix = (others("sum_suffix") + LEAN * everywhere) / (F.col("n_suffix") - 1 + LEAN)
    on_host = (others("sum_host") + LEAN * on_suffix) / (F.col("n_host") - 1 + LEAN)
    declares = (others("sum_declared") + LEAN * F.col("n_declared") / F.col("n")) / (others("sum") + LEAN)
    fused = said.withColumn("fused", F.col("log") + F.log(on_host) + F.log(declares))
    best = fused.groupBy("row", "key").agg(F.max("fused").alias("most"), F.max_by("at", F.struct("fused", -F.col("at"))).alias("best"), F.collect_list("fused").alias("all"))
    share = 1 / F.aggregate(F.transform("all", lambda x: F.exp(x - F.col("most"))), F.lit(0.0), lambda a, b: a + b)
    return best.select(F.col("key").alias(key), F.get(F.array(*map(F.lit, langs)), F.col("best")).alias("lang"), share.alias("probability"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, with the documents' languages as examples."""
    return identify(read_table(spark, root, "pages"), *train(read_table(spark, root, "documents")))
