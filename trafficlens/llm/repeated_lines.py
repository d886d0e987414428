"""Delete passages that an earlier document, or the same one, already has.

Texts are compared word by word, so a passage may begin and end anywhere in a line. Every
window of as many words as a passage needs gets an anchor that depends on its words only:
its first word with a rare hash, or a fixed place if it has none. Windows with the same
anchor form a stretch. Stretches whose anchors are followed by the same few words are
compared whole, and where they differ window by window; all but the first of equal ones
are deleted. A longer passage is deleted window by window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.common import WORD, numbered, read_table, stored, stored_for_now

PASSAGE_WORDS = 50
# One word in so many is an anchor.
RARE = 12
BLANKS = r"\x20\x09-\x0D"
# Letters that stand for a word when texts are compared.
CODE = 16
# Tables of hashes are compared in so many turns, which divides the data shuffled at once.
TURNS = 4
# A word with the blanks before it and those after it in its line, or the blanks that end a text.
PIECE = rf"[{BLANKS}]*[^{BLANKS}]+[\x20\x09\x0B-\x0D]*|[{BLANKS}]+"


def _hashes(text) -> F.Column:
    """A hash of each word of a text, without its sign."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w).bitwiseOR(F.lit(-(2**63))))


def _codes(hashes) -> F.Column:
    """The hashes in a row, ``CODE`` letters each: any part is found by its place and hashed in one go."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), "").cast("binary")


def _part(codes, start, words) -> F.Column:
    """A hash of so many ``words`` from ``start`` on."""
    return F.xxhash64(F.substring(codes, start * CODE + 1, words * CODE))


def _with(value, body) -> F.Column:
    """The array that ``body`` makes of ``value``, which is worked out once."""
    return F.flatten(F.transform(F.array(value), body))


def _stretches(hashes, min_words: int) -> F.Column:
    """The stretches of a text: the first and last of their windows, and hashes of the anchor's words and of all."""
    reach = max(1, min_words * 5 // 6)  # an anchor is one of so many words at the start of a window
    last = F.size(hashes) - min_words

    def stretches(codes, at):
        def stretch(anchor, low, high):
            return F.struct(
                _part(codes, anchor, F.lit(min_words - reach + 1)).alias("mark"),
                _part(codes, low, high - low + min_words).alias("content"),
                low.alias("low"),
                high.alias("high"),
            )

        def between(before, anchor):
            """Windows that begin after one rare word and up to the next."""
            low, high = F.greatest(before + 1, anchor - reach + 1), F.least(anchor, last)
            near = F.when(low <= high, F.array(stretch(anchor, low, high)))
            end = F.least(anchor - reach, last)
            far = F.when(before < end, F.transform(F.sequence(before + 1, end), lambda i: stretch(i + reach - 1, i, i)))
            return F.coalesce(F.flatten(F.array(near, far)), near, far, F.array())

        return F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), at), F.concat(at, beyond), between))

    places = F.filter(F.transform(hashes, lambda h, i: F.when(F.pmod(h, F.lit(RARE)) == 0, i)), lambda i: i.isNotNull())
    beyond = F.array(F.size(hashes) + reach)
    return _with(_codes(hashes), lambda codes: _with(places, lambda at: stretches(codes, at)))


def _turns(df: DataFrame, column: str) -> list[DataFrame]:
    """The rows in ``TURNS`` parts; those with the same hash in ``column`` share one."""
    return [df.where(F.pmod(column, F.lit(TURNS)) == turn) for turn in range(TURNS)]


def _runs(texts: DataFrame, min_words: int) -> DataFrame:
    """The runs in ``text`` by ``key``, which is a different one in each row and says which text is earlier."""
    long = texts.where(F.length("text") >= 2 * min_words - 1)
    stretches = long.select("key", F.inline(_with(_hashes("text"), lambda h: F.when(F.size(h) >= min_words, _stretches(h, min_words)))))
    with stored_for_now(stretches, "stretches") as stretches:

        def shared(part):
            return part.join(part.groupBy("mark").count().where("count > 1"), "mark", "left_semi")

        first, *more = map(shared, _turns(stretches, "mark"))
        met = stored(first, "met", *more)

    place = F.struct("key", "low", "high")
    contents = stored(met.groupBy("mark", "content").agg(F.min(place).alias("first"), F.count("*").alias("times")), "contents")
    whole = met.join(contents.where("times > 1"), ["mark", "content"]).where(place > F.col("first"))

    # Different stretches may still share some of their windows.
    several = contents.groupBy("mark").count().where("count > 1")
    parts = contents.join(several, "mark", "left_semi").select("first.*").groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("parts"))

    def windows(codes):
        each = F.flatten(F.transform("parts", lambda p: F.sequence(p["low"], p["high"])))
        return F.transform(each, lambda i: F.struct(_part(codes, i, F.lit(min_words)).alias("content"), i.alias("low")))

    single = long.join(parts, "key").select("key", F.inline(_with(_codes(_hashes("text")), windows)))
    with stored_for_now(single, "windows") as single:

        def again(part):
            place = F.struct("key", "low")
            first = part.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
            return part.join(first, "content").where(place > F.col("first")).select("key", "low", F.col("low").alias("high"))

        first, *more = map(again, _turns(single, "content"))
        later = stored(first, "later", *more)

    found = whole.select("key", "low", "high").union(later)
    in_text = Window.partitionBy("key").orderBy("low", "high")
    reached = F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1)) + min_words
    runs = found.withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("key", "run").agg(F.min("low").alias("start"), (F.max("high") + min_words).alias("end"))
    return stored(runs.select("key", "start", "end"), "runs")


def _numbered_runs(df: DataFrame, key: str, text: str, min_words: int) -> tuple[DataFrame, DataFrame]:
    """The rows as ``key``, ``text`` and ``row``, and the runs with the ``key`` and ``row`` of theirs."""
    rows, _ = numbered(df.select(F.col(key).alias("key"), F.col(text).alias("text")))
    runs = _runs(rows.select(F.struct("key", "row").alias("key"), "text"), min_words)
    return rows, runs.select("key.key", "key.row", "start", "end")


def repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``key``, ``start`` and ``end`` (words from 0, the end not included) of what repeats ``min_words`` or more earlier words.

    Earlier means a smaller key, null being the smallest, or a smaller place in the same text; of rows
    that share a key, one counts as earlier. A text's runs neither overlap nor touch. Null texts have none.
    """
    return _numbered_runs(df, key, text, min_words)[1].select(F.col("key").alias(key), "start", "end")


def _without(text, runs) -> F.Column:
    """The text without the given runs of words; what is left of a line stays a line of its own."""

    def kept(pieces):
        def after(run, following):
            rest = F.array_join(F.slice(pieces, run["end"] + 1, following["start"] - run["end"]), "")
            # The blanks before the run part its neighbours, unless a line ends there.
            blanks = F.regexp_extract(pieces[run["start"]], rf"^[{BLANKS}]*", 0)
            return F.when((rest == "") | rest.rlike(rf"^[{BLANKS}]*\n"), rest).otherwise(F.concat(blanks, rest))

        end = F.struct(F.size(pieces).alias("start"), F.size(pieces).alias("end"))
        start = F.array_join(F.slice(pieces, 1, runs[0]["start"]), "")
        rests = F.zip_with(runs, F.concat(F.slice(runs, 2, F.size(runs)), F.array(end)), after)
        return F.concat(F.array(start), rests)

    joined = F.array_join(_with(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), kept), "")
    return F.when(runs[0]["start"] == 0, F.regexp_replace(joined, r"^\n+", "")).otherwise(joined)


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``key``, the text without its repeated runs, and ``removed_lines``, how many lines went whole.

    Every row of ``df`` gives one, also where several share a key or have none; null texts stay null.
    """
    rows, runs = _numbered_runs(df, key, text, min_words)
    texts = rows.join(runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")), "row", "left")
    kept = F.when(F.col("runs").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("runs")))

    def lines(column):
        return F.regexp_count(column, F.lit(rf"[^{BLANKS}][^\n]*"))

    removed = F.when(F.col("runs").isNull(), 0).otherwise(lines(F.col("text")) - lines(F.col("kept")))
    return texts.withColumn("kept", kept).select(F.col("key").alias(key), F.col("kept").alias(text), removed.alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeats(read_table(spark, root, "documents"))
