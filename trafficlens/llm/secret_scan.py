"""Find secrets in texts: known shapes, and tokens that pass a battery of randomness tests.

Every long token is tested against the alphabet of its inferred encoding: are its symbols
spread evenly (chi-squared), do they change between the alphabet's halves as often as
chance has it (runs), and is each symbol unrelated to the next (serial correlation)?
Alphabets begin with the letters that words use most, so words, names and paths stray
from chance the further the longer they are. How far a token stays below that is the evidence
that it is no such text. Tokens are reported as ``random`` with a controlled rate of false
discoveries among all tokens of similar length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.common import read_table, stored

NAMED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY_ID, HEX = r"(AKIA([A-Z0-9]+))", r"(([0-9a-f]+))"
LONG_TOKEN = r"(([A-Za-z0-9+/_-]{20,}))"
KINDS = ("assign", "access", "hex", "random")
DIGITS, SIGNS = "0123456789", "+/-_"
LETTERS = "etaoinshrdlucmfwypvbgkjqxz"  # from common to rare in English text
# Encodings from narrow to wide: what a token consists of, and its alphabet.
ALPHABETS = {
    "[0-9a-f]": "abcdef" + DIGITS,
    "[0-9A-F]": "ABCDEF" + DIGITS,
    "[a-z]": LETTERS,
    "[A-Z]": LETTERS.upper(),
    "[0-9a-z]": LETTERS + DIGITS,
    "[0-9A-Z]": LETTERS.upper() + DIGITS,
    "[0-9A-Za-z]": LETTERS + LETTERS.upper() + DIGITS,
    "[0-9A-Za-z+/_-]": LETTERS + LETTERS.upper() + DIGITS + SIGNS,
}
STEPS = 8  # steps of -ln(p) in which outcomes are counted


def _found(kind: str, pattern: str, likely: str) -> Column:
    """The matches of a pattern with the text between them; texts without a likely match give none."""
    text = F.col("text")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value"),
    )
    return F.when(text.rlike(likely), F.struct(F.lit(kind).alias("kind"), parts.alias("parts")))


def spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of every kind: ``row``, ``key``, ``kind``, ``start``, ``end`` (code points) and ``value``.

    Each row of ``df`` has its own ``row`` and, besides its matches, one entry whose ``kind`` is null.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    kinds = F.array(
        _found("assign", NAMED, NAMED.replace("_.=-]+)", "_.=-]{8,})")),
        _found("access", KEY_ID, "AKIA[A-Z0-9]{12}"),
        _found("hex", HEX, "[0-9a-f]{32}"),
        _found("random", LONG_TOKEN, "[A-Za-z0-9+/_-]{20}"),
    )
    found = rows.select("row", "key", F.explode(F.array_append(F.array_compact(kinds), F.struct(F.lit(None).alias("kind"), F.lit(None).alias("parts")))).alias("found"))
    found = found.select("row", "key", "found.kind", F.posexplode_outer("found.parts").alias("place", "part"))
    before, match = F.char_length("part.before"), F.coalesce(F.char_length("part.match"), F.lit(0))
    found = found.select("row", "key", "kind", "place", before.alias("before"), match.alias("length"), "part.value")
    upto = Window.partitionBy("row", "kind").orderBy("place")
    found = found.withColumn("end", F.sum(F.col("before") + F.col("length")).over(upto))
    size = F.when(F.col("kind") == "access", F.col("length")).otherwise(F.char_length("value"))
    least = F.when(F.col("kind") == "assign", 8).when(F.col("kind") == "access", 16).when(F.col("kind") == "hex", 32).otherwise(20)
    return found.where(F.col("kind").isNull() | (size >= least)).select("row", "key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value")


def evidence(value: Column) -> Column:
    """-ln of how likely a token made of words is to look as random as this one."""
    alphabet = F.coalesce(*(F.when(value.rlike(f"^{symbols}+$"), F.lit(order)) for symbols, order in ALPHABETS.items()))
    size, n = F.char_length(alphabet).cast("double"), F.char_length(value).cast("double")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c).cast("double"))
    codes = F.filter(codes, lambda c: c > 0)
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, b: a + b)
    symbols = F.array_distinct(codes)
    squares = total(F.transform(symbols, lambda s: F.pow(F.size(F.filter(codes, lambda c: c == s)).cast("double"), F.lit(2.0))))
    freedom = size - 1
    spread = (F.cbrt(F.greatest(squares * size / n - n, F.lit(0.0)) / freedom) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
    changes = total(F.transform(pairs, lambda p: F.when((p.a > size / 2) != (p.b > size / 2), 1.0).otherwise(0.0)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle, variance = (size + 1) / 2, (size * size - 1) / 12
    serial = total(F.transform(pairs, lambda p: (p.a - middle) * (p.b - middle))) / (variance * F.sqrt(n - 1))
    worst = F.greatest(spread, F.abs(runs), F.abs(serial))
    # The worst of the tests grows with the root of the length for words, and stays where it is for random tokens.
    short = F.greatest(F.sqrt(n) - worst, F.lit(0.0))
    return short * short / 2


def random_tokens(found: DataFrame, rate: float = 0.05) -> DataFrame:
    """The tokens that look random, with no more than ``rate`` of false discoveries expected among them."""
    tested = found.withColumn("band", F.floor(F.log2(F.char_length("value").cast("double")) * 2))
    tested = stored(tested.withColumn("step", F.least(F.floor(evidence(F.col("value")) * STEPS), F.lit(1000))), "tested-tokens")
    # The step-up rule needs only counts by length band and step: a table of bounded size.
    counts = tested.groupBy("band", "step").agg(F.count("*").alias("n"))
    most = F.sum("n").over(Window.partitionBy("band").orderBy(F.desc("step")))
    counts = counts.withColumn("share", most / F.sum("n").over(Window.partitionBy("band")))
    cuts = counts.where(F.exp(-F.col("step") / STEPS) <= F.col("share") * rate).groupBy("band").agg(F.min("step").alias("cut"))
    return tested.join(F.broadcast(cuts), "band").where("step >= cut").select(found.columns)


def scan(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets, in the columns of ``spans``, and one entry of null ``kind`` per row of ``df``.

    Null and empty texts have no secrets. Rows that share a key, or have none, keep their own.
    """
    found = stored(spans(df, key, text), "spans")
    return found.where("kind is null or kind != 'random'").union(random_tokens(found.where("kind = 'random'")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per row of the documents: how many secrets of each known shape it holds, and where all of them are."""
    documents = read_table(spark, root, "documents")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s.span), ",")
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    known, every = (F.collect_list(F.when(chosen, span)) for chosen in (F.col("kind") != "random", F.col("kind").isNotNull()))
    found = scan(documents).groupBy("row").agg(F.first("key").alias("doc_id"), *counts, known.alias("known"), every.alias("every"))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS[:3]), F.sha2(joined(F.col("known")).cast("binary"), 256).alias("base_sha256"), joined(F.col("every")).alias("spans"))
