"""Flow-log text: file lines -> records with an epoch-second start time.

A flow-log file is gzip text with one header line, then one record per line of
white-space separated fields::

    version account-id interface-id srcaddr dstaddr srcport dstport protocol
    packets bytes start end action log-status

Only ``start`` (the eleventh field) is needed for counting. A file whose first
data line says ``NODATA`` counts as empty as a whole; later ``NODATA`` or
``SKIPDATA`` lines with an integer start are counted like any other record.

Two inputs are supported: a table of lines ``(file_key, line_no, line,
landed_at)`` as landed, and raw ``.log.gz`` files read with
:func:`read_flow_log_files`, which produces the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import relative_key

FIELDS = [
    "version", "account_id", "interface_id", "srcaddr", "dstaddr", "srcport", "dstport",
    "protocol", "packets", "bytes", "start", "end", "action", "log_status",
]
INT_FIELDS = {"version", "srcport", "dstport", "protocol"}
LONG_FIELDS = {"packets", "bytes", "start", "end"}
TIME_FIELDS = {"start": "start_time", "end": "end_time"}
START_INDEX = FIELDS.index("start")
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def read_flow_log_files(spark: SparkSession, path: str, glob: str = "*.log.gz") -> DataFrame:
    """Read gzip flow-log files into ``(file_key, line_no, line, landed_at)``.

    Gzip does not split, so each file is one task; ``wholetext`` keeps the line
    order, which a line-based text scan does not expose. A trailing empty element
    after the last newline is dropped.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob).text(path, wholetext=True)
        .select(relative_key(path, spark).alias("file_key"),
                F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    )
    body = F.regexp_replace("value", r"\n\z", "")
    lines = raw.select("file_key", "landed_at", F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    return lines.select("file_key", F.col("line_no").cast("int").alias("line_no"), "line", "landed_at")


def split_fields(line: Column) -> Column:
    """Split on runs of white space, ignoring leading and trailing space."""
    return F.split(F.trim(F.regexp_replace(line, r"\s+", " ")), " ")


def whole_number(text: Column) -> Column:
    """The text as BIGINT when it is digits with an optional minus and fits, else null."""
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))


# The eleventh white-space separated field when it is an integer of at most 18 digits.
START_FIELD = r"^\s*(?:\S+\s+){%d}(-?[0-9]{1,18})(?:\s|$)" % START_INDEX


def typed_records(lines: DataFrame) -> DataFrame:
    """The data lines of files that count, with typed fields and ``valid``.

    A line is valid with exactly the 14 fields, whole numbers that fit their columns and times in the years
    1970 to 9999. ``-`` gives null, but every record needs a start. The columns are ``file_key``, ``line_no``,
    ``line``, the fields with ``start_time`` and ``end_time`` for the seconds, and ``day``, the UTC day of the start.
    """
    data = lines.where(F.col("line_no") >= 1).select("file_key", "line_no", "line")
    # Exploded, the fields are read once per line, however often a filter on ``valid`` names them.
    read = F.transform(F.array(split_fields(F.col("line"))), lambda f: F.struct(f.alias("f"), F.transform(f, whole_number).alias("numbers")))
    data = data.join(nodata_files(lines), "file_key", "left_anti").select("*", F.inline_outer(read))
    typed, sound = {}, F.size("f") == len(FIELDS)
    for i, name in enumerate(FIELDS):
        text = F.get("f", i)
        value = F.when(text != "-", text)
        if name in INT_FIELDS | LONG_FIELDS:
            value = F.get("numbers", i)
            if name in INT_FIELDS:
                value = value.try_cast("int")
            if name in TIME_FIELDS:
                value = F.when(value.between(0, TIMESTAMP_SECONDS[1]), F.timestamp_seconds(value))
            sound &= value.isNotNull() if name == "start" else (text == "-") | value.isNotNull()
        typed[TIME_FIELDS.get(name, name)] = value
    rows = data.select("file_key", "line_no", "line", *[c.alias(n) for n, c in typed.items()], F.coalesce(sound, F.lit(False)).alias("valid"))
    return rows.withColumn("day", F.to_date("start_time"))


def nodata_files(lines: DataFrame) -> DataFrame:
    """File keys whose first data line (line 1) contains ``NODATA``."""
    return lines.where((F.col("line_no") == 1) & F.col("line").contains("NODATA")).select("file_key").distinct()


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) with their ``start`` in seconds.

    It is null when it is missing, not an integer or beyond the years 1 to 9999. The field is read in a
    step of its own, so that the test of its range does not read it again.
    """
    read = lines.where(F.col("line_no") >= 1).withColumn("start", F.regexp_extract("line", START_FIELD, 1).try_cast("bigint"))
    return read.withColumn("start", F.when(F.col("start").between(*TIMESTAMP_SECONDS), F.col("start")))


def minute_of(start: Column) -> Column:
    """Epoch seconds -> the UTC minute as TIMESTAMP (integer arithmetic, zone-free)."""
    return F.timestamp_seconds(start - F.pmod(start, F.lit(60)))
