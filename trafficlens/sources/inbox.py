"""CSV files dropped into an inbox, as a table of lines ``(file_key, line_no, line, landed_at)``.

Three layouts share the inbox:

* ``inbox/<source>/.../data-<n>.csv``: no header, ``yyyy-MM-dd HH:mm:ss,value``;
* ``history/<source>/counts-<n>.csv``: header ``Datetime,Count``, then the same;
* ``minutes/<source>/weekday-counts-<n>.csv``: header ``id;count;weekday;weekdayId``.

Lines are validated with built-in expressions; invalid lines go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import relative_key

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MINUTE_KEY_TEXT = r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}$"
INTEGER_TEXT = r"^-?\d{1,18}$"


def read_inbox_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Raw CSV files -> ``(file_key, line_no, line, landed_at)``, keeping line order."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob).text(path, wholetext=True)
        .select(relative_key(path, spark).alias("file_key"),
                F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    )
    return file_lines(raw)


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(file_key, landed_at, value)`` -> their numbered lines."""
    body = F.regexp_replace("value", r"\n$", "")
    lines = files.select("file_key", "landed_at", F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    return lines.select("file_key", F.col("line_no").cast("int").alias("line_no"), "line", "landed_at")


def clean_line(line: Column) -> Column:
    """Remove trailing white space and carriage returns."""
    return F.regexp_replace(line, r"[\s\r]+$", "")


def folder_of(file_key: Column) -> Column:
    """The first path segment: ``inbox/<source>/...`` -> ``inbox``."""
    return F.split(file_key, "/").getItem(0)


def source_of(file_key: Column) -> Column:
    """The second path segment: ``inbox/<source>/...`` -> ``<source>``."""
    return F.split(file_key, "/").getItem(1)


def finite_number(text: Column) -> Column:
    """The number in ``text`` or null when it is not a finite number."""
    v = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def series_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Series CSV lines -> ``(points, quarantine)``.

    ``points``: ``file_key, line_no, ts, value``; files under ``history/`` skip their
    header at line 0. ``quarantine``: other lines that are blank, junk or carry a
    non-numeric value.
    """
    files = lines.where(
        F.col("file_key").startswith("inbox/")
        | (F.col("file_key").startswith("history/") & (F.col("line_no") >= 1))
    )
    text = clean_line(F.col("line"))
    parts = F.split(text, ",")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    ts = F.when(first.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(first, F.lit("yyyy-MM-dd HH:mm:ss")))
    value = finite_number(second)
    parsed = files.select(
        "file_key", "line_no", "line",
        F.when(F.size(parts) == 2, ts).alias("ts"),
        F.when(F.size(parts) == 2, value).alias("value"),
    )
    valid = F.col("ts").isNotNull() & F.col("value").isNotNull()
    return (parsed.where(valid).select("file_key", "line_no", "ts", "value"),
            parsed.where(~valid).select("file_key", "line_no", "line"))


def minute_count_lines(lines: DataFrame) -> DataFrame:
    """``minutes/`` files -> typed rows ``file_key, line_no, dateminute, number_of_requests,
    weekday_string, weekday_id``; the header (line 0) and invalid lines are skipped."""
    rows = lines.where(F.col("file_key").startswith("minutes/") & (F.col("line_no") >= 1))
    parts = F.split(clean_line(F.col("line")), ";")
    key, count, name, wid = (F.get(parts, i) for i in range(4))
    valid = (F.size(parts) == 4) & key.rlike(MINUTE_KEY_TEXT) & count.rlike(INTEGER_TEXT) & wid.rlike(INTEGER_TEXT)
    return rows.where(valid).select(
        "file_key", "line_no",
        F.translate(key, "_-", "").try_cast("bigint").alias("dateminute"),
        count.try_cast("bigint").alias("number_of_requests"),
        name.alias("weekday_string"),
        wid.try_cast("int").alias("weekday_id"),
    )
