"""Mix sources to target weights by a low-discrepancy schedule.

The mixture is a row of slots. Each source owns a share of the interval from 0 to 1 as wide as its
target weighs, and a slot goes to the source whose share holds the slot's van der Corput point.
These points spread evenly at every scale, so any stretch of the mixture holds the
sources in their target shares. Each source's documents are shuffled, laid end to end and cut into
equal blocks of words; its slots take the blocks in turn, going round again when the source is
used up.

Slots hold about ``BLOCK_WORDS`` words, so their number grows with the corpus. Sources too
small for ``LEAST_SLOTS`` such slots are scheduled with others of their size, in shorter slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.common import WORD, fresh, numbered, read_table, stored

BLOCK_WORDS = 4096
LEAST_SLOTS = 256
CHUNK_BITS = 16


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Share the corpus' words among its sources by weight, each at most ``repeats`` times its size.

    ``sources`` has ``source`` and ``source_size``. Weights go round the sources in code point
    order, null last. What a capped source cannot take goes to the others by weight: the target is
    ``min(repeats * size, level * weight)`` at the level where the targets sum to the corpus.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    most = F.col("source_size") * repeats
    by_ratio = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.sum(most).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # With the first k sources capped, the others share the rest at this level. It rises with k until
    # no open source is above its cap and falls afterwards, so the largest one is right.
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0))) / open_weight)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def with_offsets(df: DataFrame, group: str, chunk: Column, order: list[str], size: str) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the rows of the group that come before each one.

    ``chunk`` must rise with ``order``. Sums over whole chunks are carried on, so a large group is many tasks' work.
    """
    df = df.withColumn("chunk", chunk)
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(group, "chunk").agg(F.sum(size).alias("n")).select(group, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.sum(size).over(Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return df.join(chunks, [group, "chunk"]).withColumn("offset", F.col("start") + inside - F.col(size)).drop("chunk", "start")


def slot_shares(sources: DataFrame) -> DataFrame:
    """Add to each source its ``words`` (the whole ones of its target), ``bits`` (its schedule has ``2 ** bits`` slots)
    and the points it owns, ``first`` to ``last``, in steps of one slot's width."""
    # Sources whose slots have the same length, to the next power of two, share a schedule.
    level = F.floor(F.log2(F.least(F.lit(BLOCK_WORDS), F.col("target") / LEAST_SLOTS)))
    within = Window.partitionBy("level").orderBy("place")
    shares = sources.where("source_size > 0").withColumn("level", level).withColumn("upto", F.sum("target").over(within))
    total = F.max("upto").over(Window.partitionBy("level"))
    shares = shares.withColumn("total", total).withColumn("before", F.coalesce(F.lag("upto").over(within), F.lit(0.0)))
    shares = shares.withColumn("bits", F.greatest(F.ceil(F.log2(F.col("total") / F.pow(F.lit(2.0), "level"))), F.lit(0)).cast("int"))
    point = lambda words: F.ceil(F.col(words) / F.col("total") * F.pow(F.lit(2.0), "bits"))
    return shares.select("place", "source_size", F.round("target").cast("long").alias("words"), "bits", point("before").alias("first"), (point("upto") - 1).alias("last"))


def schedule(shares: DataFrame) -> DataFrame:
    """The slots of every source: ``place`` of the source, ``slot`` in its schedule and ``rank`` among the source's slots."""
    chunks = F.sequence(F.shiftright("first", CHUNK_BITS), F.shiftright("last", CHUNK_BITS))
    parts = shares.select("place", "bits", "first", "last", F.explode(chunks).alias("part")).repartition("place", "part")
    start = F.shiftleft("part", CHUNK_BITS)
    points = parts.select("place", "bits", F.explode(F.sequence(F.greatest("first", start), F.least("last", start + (1 << CHUNK_BITS) - 1))).alias("point"))
    # Slot i has the point whose binary digits are those of i in reverse; so has each point its slot.
    slot = F.conv(F.rpad(F.reverse(F.bin("point")), F.greatest("bits", F.lit(1)), F.lit("0")), 2, 10).cast("long")
    slots = points.select("place", slot.alias("slot"), F.lit(1).alias("one"))
    return with_offsets(slots, "place", F.shiftright("slot", CHUNK_BITS), ["slot"], "one").select("place", "slot", F.col("offset").alias("rank"))


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each row a mixture with the given source weights takes.

    Returns per row ``key``, ``size`` in words, its source's ``source_size`` and ``target``, and
    ``taken``: the words that the mixture's slots take from it, repeats counted, at most
    ``repeats * size``. A source's ``taken`` sum up to its target, rounded to a whole word. A null source
    is a source of its own; a null or blank text has no words and gives none. The same rows always
    give the same mixture.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = df.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    sources = stored(sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "targets")
    rows = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    shares = slot_shares(sources)
    texts = rows.where("size > 0").select("place", "row", "size", F.xxhash64("key", F.lit(seed)).alias("order"))
    texts = with_offsets(texts, "place", F.shiftrightunsigned("order", 64 - CHUNK_BITS), ["order", "row"], "size")
    texts = texts.join(shares.withColumn("slots", F.col("last") - F.col("first") + 1), "place")
    # What a source gives is its stream of texts, begun again as often as needed and cut into one block per slot.
    again = F.sequence(F.lit(0), F.floor((F.col("words") - F.col("offset") - 1) / F.col("source_size")))
    texts = texts.where("offset < words").select("*", F.explode(again).alias("round"))
    texts = texts.withColumn("start", F.col("offset") + F.col("round") * F.col("source_size"))
    texts = texts.withColumns({"end": F.least(F.col("start") + F.col("size"), "words"), "length": F.col("words") / F.col("slots")})
    cut = lambda block: F.when(block == F.col("slots"), F.col("words")).otherwise(F.floor(block * F.col("length")))
    near = F.sequence(F.greatest(F.floor(F.col("start") / F.col("length")) - 1, F.lit(0)), F.least(F.floor(F.col("end") / F.col("length")) + 1, F.col("slots") - 1))
    pieces = texts.select("place", "row", "start", "end", "words", "slots", "length", F.explode(near).alias("rank"))
    held = F.least("end", cut(F.col("rank") + 1)) - F.greatest("start", cut(F.col("rank")))
    pieces = pieces.select("place", "row", "rank", held.alias("held")).where("held > 0")
    taken = pieces.join(schedule(shares), ["place", "rank"]).groupBy("row").agg(F.sum("held").alias("taken"))
    return rows.join(taken, "row", "left").select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_rows(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of a mixture: each as often as its taken words fill it, to the nearest whole copy."""
    rows, row = numbered(df)
    count = fresh(rows, "copies")
    own = F.struct(F.col(key).alias("key"), F.col(row).alias("row"))
    counted = mix(rows.select(own.alias("own"), F.col(text).alias("text"), F.col(source).alias("source")), "own")
    copies = counted.where("taken > 0").select(F.col("own.row").alias(row), F.round(F.col("taken") / F.col("size")).cast("int").alias(count)).where(F.col(count) > 0)
    return rows.join(copies, row).select(*df.columns, F.explode(F.sequence(F.lit(1), count)).alias(count)).drop(count)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a 5 : 2 : 1 mixture of the documents' sources takes from each document."""
    return mix(read_table(spark, root, "documents"))
