"""Jobs over flow logs: per-minute record counts and the five-minute flow series.

Counting is planned for the largest table. Lines are parsed with narrow
expressions, then counted per ``(file_key, minute)`` -- a hash aggregate whose
map-side partial aggregation collapses a file's records to a handful of rows
before any shuffle. Only those reduced rows meet the (small) set of NODATA files
in an anti-join, and a final aggregate sums per minute. A hot interface or a hot
minute is absorbed by the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.operators import seasonal, series
from trafficlens.session import checkpoint_root
from trafficlens.sinks import writers
from trafficlens.sinks.snapshots import SnapshotTable
from trafficlens.sources import flow_logs as fl
from trafficlens.sources.tables import read_table

FREQ = "5min"
TRAIN_END, TEST_END = "2019-01-28 00:00:00", "2019-02-04 00:00:00"
INTERFACE_FIELD = r"^\s*\S+\s+\S+\s+(\S+)"
STORED_RECORDS = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    *(T.StructField(fl.TIME_FIELDS.get(name, name), T.TimestampType() if name in fl.TIME_FIELDS else T.IntegerType() if name in fl.INT_FIELDS
                    else T.LongType() if name in fl.LONG_FIELDS else T.StringType()) for name in fl.FIELDS),
    T.StructField("day", T.StringType()),
])
STORED_LINES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("day", T.StringType()),
])


def count_per_minute(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flow-log lines -> ``(counts, quarantine)``.

    ``counts``: one row per UTC minute with records, ``minute, minute_key, n``.
    ``quarantine``: data lines of counted files whose ``start`` is not an integer.
    """
    data = fl.data_lines(lines.select("file_key", "line_no", "line"))
    skip = fl.nodata_files(lines)
    # Lines without a start are left out by their count; a filter on the start would parse each line once more.
    per_file = data.groupBy("file_key", fl.minute_of(F.col("start")).alias("minute")).agg(F.count("start").alias("n")).where("n > 0")
    counted = per_file.join(skip, on="file_key", how="left_anti")
    counts = counted.groupBy("minute").agg(F.sum("n").cast("bigint").alias("n")).select(
        "minute", timefn.minute_key_of(F.col("minute")).alias("minute_key"), "n"
    )
    quarantine = data.where(F.col("start").isNull()).join(skip, on="file_key", how="left_anti").select(
        "file_key", "line_no", "line"
    )
    return counts, quarantine


def flow_log_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    counts, _ = count_per_minute(read_table(spark, root, "flow_log_lines"))
    return counts


def five_minute_series(counts: DataFrame, freq: str = FREQ) -> DataFrame:
    """Minute counts -> a regular series ``(ts, n)`` with empty buckets as 0."""
    ts = counts.select(F.col("minute").alias("ts"), F.col("n"))
    out = series.resample_sum(ts, freq, ts="ts", value="n")
    return out.select("ts", F.col("n").cast("bigint").alias("n"))


def flow_counts_five_minute(spark: SparkSession, root: str) -> DataFrame:
    return five_minute_series(flow_log_minute_counts(spark, root))


def outlying_buckets(buckets: DataFrame, width: float = 1.0) -> DataFrame:
    """Fit the slot baseline on the buckets of the split ``train`` and flag the outliers of ``test``."""
    return seasonal.train_test_band(buckets, width=width, value="n").select("ts", "n", "expected", "deviation", "direction")


def flow_band_anomalies(spark: SparkSession, root: str, train_end: str = TRAIN_END, test_end: str = TEST_END, width: float = 1.0) -> DataFrame:
    """Fit the slot baseline on buckets up to ``train_end`` and flag the next week's outliers."""
    return outlying_buckets(series.split_by_time(flow_counts_five_minute(spark, root), train_end, test_end), width).drop("direction")


def interface_counts(lines: DataFrame, freq: str = FREQ) -> DataFrame:
    """Flow-log records per bucket ``ts`` and ``interface_id``, the third field as written."""
    data = fl.data_lines(lines.select("file_key", "line_no", "line"))
    bucket = timefn.snap_floor(fl.minute_of(F.col("start")), freq).alias("ts")
    interface = F.regexp_extract("line", INTERFACE_FIELD, 1).alias("interface_id")
    per_file = data.groupBy("file_key", bucket, interface).agg(F.count("start").alias("n")).where("n > 0")
    return per_file.join(fl.nodata_files(lines), "file_key", "left_anti").groupBy("ts", "interface_id").agg(F.sum("n").alias("n"))


def anomaly_drivers(counts: DataFrame, train_end: str = TRAIN_END, test_end: str = TEST_END, top: int | None = 10) -> DataFrame:
    """The interfaces that moved each outlying bucket most in its direction, ``top`` of them or all that did.

    An interface's ``excess`` is what it sent beyond its ``usual`` share, its mean over the training buckets
    of the same slot. What all interfaces sent beyond theirs adds up to the bucket's own distance from
    its expected value. ``counts`` is read several times, so it should be stored.
    """
    total = counts.groupBy("ts").agg(F.sum("n").alias("n")).withColumnRenamed("ts", "minute")
    buckets = series.split_by_time(five_minute_series(total), train_end, test_end)
    training = seasonal.with_slot(buckets.where("split = 'train'")).groupBy(*seasonal.SLOT).agg(F.count("*").alias("n_buckets"))
    outliers = seasonal.with_slot(outlying_buckets(buckets).select("ts", "direction")).join(training, seasonal.SLOT)

    sent = counts.join(outliers.select("ts", "direction"), "ts").select("ts", "direction", "interface_id", F.col("n").alias("n_records"), F.lit(0.0).alias("usual"))
    trained = seasonal.with_slot(counts.where(F.col("ts") <= timefn.ts_lit(train_end))).groupBy(*seasonal.SLOT, "interface_id").agg(F.sum("n").alias("n"))
    share = (F.col("n") / F.col("n_buckets")).alias("usual")
    usual = trained.join(outliers, seasonal.SLOT).select("ts", "direction", "interface_id", F.lit(0).cast("bigint").alias("n_records"), share)
    both = sent.unionByName(usual).groupBy("ts", "direction", "interface_id").agg(F.sum("n_records").alias("n_records"), F.sum("usual").alias("usual"))
    both = both.withColumn("excess", F.round(F.col("n_records") - F.col("usual"), 6))
    moved = both.withColumn("_push", F.when(F.col("direction") == "high", F.col("excess")).otherwise(-F.col("excess"))).where("_push > 0")
    rank = F.row_number().over(Window.partitionBy("ts").orderBy(F.desc("_push"), "interface_id"))
    ranked = moved.withColumn("driver_rank", rank)
    if top is not None:
        ranked = ranked.where(F.col("driver_rank") <= top)
    return ranked.select("ts", "driver_rank", "direction", "interface_id", "n_records", "usual", "excess")


def interface_anomaly_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The ten network interfaces that moved each anomalous five-minute bucket of flow traffic most."""
    checkpoint_root(spark)
    return anomaly_drivers(interface_counts(read_table(spark, root, "flow_log_lines")).checkpoint())


def flow_record_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every valid flow-log record with typed fields and its day."""
    return fl.typed_records(read_table(spark, root, "flow_log_lines")).where("valid").drop("line", "valid")


def store_flow_records(lines: DataFrame, output: str) -> dict[str, SnapshotTable]:
    """Add flow-log files to the tables ``records``, by day of the record, and ``quarantine``, by day of the file, below ``output``.

    ``lines`` is a landed table or what ``read_flow_log_files`` gives. Log files never change once written, so
    adding one again replaces its rows by the same ones. All data lines of the files that count are in one
    of the tables.
    """
    tables = {"records": SnapshotTable(f"{output.rstrip('/')}/records", STORED_RECORDS), "quarantine": SnapshotTable(f"{output.rstrip('/')}/quarantine", STORED_LINES)}
    rows = fl.typed_records(lines)
    records = rows.where("valid").withColumn("day", F.col("day").cast("string")).select(STORED_RECORDS.names)
    tables["records"].replace_keys(records, records.select("day", "file_key"))
    day = F.regexp_replace(F.regexp_extract("file_key", r"/(\d{4}/\d\d/\d\d)/", 1), "/", "-")
    bad = rows.where("NOT valid").select("file_key", "line_no", "line", F.when(day != "", day).otherwise("undated").alias("day"))
    tables["quarantine"].replace_keys(bad, bad.select("day", "file_key"))
    return tables


def backward_smoothed_series(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    s = flow_counts_five_minute(spark, root)
    return series.smooth(s, n, "backward", value="n", out="smoothed").select("ts", "n", "smoothed")


def split_by_fraction(spark: SparkSession, root: str, fraction: float = 0.8, skip: int = 3000,
                      gap: int = 1) -> DataFrame:
    s = flow_counts_five_minute(spark, root)
    return series.split_by_fraction(s, fraction, skip, gap).select(
        "ts", "n", F.col("position").cast("bigint").alias("position"), "split"
    )


def weekly_overlay(spark: SparkSession, root: str, first_n: int = 4) -> DataFrame:
    s = flow_counts_five_minute(spark, root)
    return series.weekly_overlay(s, first_n).select("week_start", "week_index", "position", "ts", "n")


def ordered_minute_series(spark: SparkSession, root: str) -> DataFrame:
    counts = flow_log_minute_counts(spark, root)
    return series.order_series(counts, ts="minute").select("position", "minute", "n")


def series_time_slice(spark: SparkSession, root: str, start: str = "2019-01-14 00:00:00",
                      end: str = "2019-01-21 00:00:00") -> DataFrame:
    return series.slice_time(flow_counts_five_minute(spark, root), start, end, closed="left")


def with_weekday(counts: DataFrame) -> DataFrame:
    """Add the English weekday name and number (Monday = 0) and the ``;`` line."""
    out = counts.select(
        "minute_key", "n",
        F.date_format("minute", "EEEE").alias("weekday"),
        timefn.weekday_id(F.col("minute")).cast("int").alias("weekday_id"),
    )
    return out.withColumn("line", F.concat_ws(";", "minute_key", F.col("n").cast("string"), "weekday",
                                              F.col("weekday_id").cast("string")))


def minute_counts_with_weekday(spark: SparkSession, root: str) -> DataFrame:
    return with_weekday(flow_log_minute_counts(spark, root))


def write_weekday_file(rows: DataFrame, path: str) -> None:
    """Write the ``;``-separated minute file with header ``id;count;weekday;weekdayId``."""
    out = rows.select(F.col("minute_key").alias("id"), F.col("n").alias("count"), "weekday",
                      F.col("weekday_id").alias("weekdayId"))
    writers.write_csv(out, path, header=True, sep=";", order_by=["id"])


def counter_items(counts: DataFrame, table_name: str) -> DataFrame:
    """Render minute counts as key-value puts ``{"id": {"S": key}, "value": {"S": n}}``."""
    item = F.to_json(F.struct(
        F.struct(F.col("minute_key").alias("S")).alias("id"),
        F.struct(F.col("n").cast("string").alias("S")).alias("value"),
    ))
    return counts.select(F.lit(table_name).alias("table_name"), F.col("minute_key").alias("key"), item.alias("item"))


def run_minute_counts(spark: SparkSession, lines: DataFrame, output: str, table_name: str = "flow-minute-counts",
                      counter_table: str | None = None) -> dict[str, str]:
    """The counting job over a flow-log prefix (as a lines table or from raw files).

    Writes ``counts/``, ``quarantine/`` (lines without an integer start) and upserts
    the counts into the counter table at ``counter_table`` (keyed by minute key,
    latest write wins), creating it when absent.
    """
    from trafficlens.sources import kv_items

    counts, quarantine = count_per_minute(lines)
    out = output.rstrip("/")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    table = counter_table or f"{out}/counter_table"
    saved = spark.read.parquet(f"{out}/counts")
    kv_items.upsert_items(spark, table, counter_items(saved, table_name))
    return {"counts": f"{out}/counts", "quarantine": f"{out}/quarantine", "counter_table": table}


# --- reference SQL (DuckDB), the same results stated declaratively --------

MINUTE_COUNTS_CTE = r"""
flow_fields AS (
    SELECT file_key, line_no,
           string_split(trim(regexp_replace(line, '\s+', ' ', 'g')), ' ') AS f
    FROM flow_log_lines WHERE line_no >= 1
),
nodata_files AS (
    SELECT DISTINCT file_key FROM flow_log_lines WHERE line_no = 1 AND contains(line, 'NODATA')
),
flow_records AS (
    SELECT CAST(f[11] AS BIGINT) AS start
    FROM flow_fields
    WHERE regexp_full_match(coalesce(f[11], ''), '-?[0-9]{1,18}')
      AND file_key NOT IN (SELECT file_key FROM nodata_files)
),
minute_counts AS (
    SELECT make_timestamp((start - ((start % 60) + 60) % 60) * 1000000) AS minute, count(*) AS n
    FROM flow_records GROUP BY 1
)"""

FLOW_LOG_MINUTE_COUNTS_SQL = f"""
WITH {MINUTE_COUNTS_CTE}
SELECT minute, strftime(minute, '%Y-%m-%d_%H-%M') AS minute_key, CAST(n AS BIGINT) AS n
FROM minute_counts
"""

FIVE_MINUTE_CTE = MINUTE_COUNTS_CTE + r""",
five_sums AS (
    SELECT epoch_us(minute) - epoch_us(minute) % 300000000 AS us, sum(n) AS n
    FROM minute_counts GROUP BY 1
),
five_grid AS (
    SELECT unnest(generate_series(min(us), max(us), 300000000)) AS us FROM five_sums
),
five_minute AS (
    SELECT make_timestamp(g.us) AS ts, CAST(coalesce(s.n, 0) AS BIGINT) AS n
    FROM five_grid g LEFT JOIN five_sums s USING (us)
)"""

FLOW_COUNTS_FIVE_MINUTE_SQL = f"""
WITH {FIVE_MINUTE_CTE}
SELECT ts, n FROM five_minute
"""

FLOW_BAND_ANOMALIES_SQL = f"""
WITH {FIVE_MINUTE_CTE},
slotted AS (
    SELECT ts, n, isodow(ts) <= 5 AS wk, hour(ts) AS h, minute(ts) AS m FROM five_minute
),
train AS (SELECT * FROM slotted WHERE ts <= TIMESTAMP '2019-01-28 00:00:00'),
means AS (SELECT wk, h, m, avg(n) AS expected FROM train GROUP BY ALL),
profile AS (
    SELECT t.wk, t.h, t.m, any_value(e.expected) AS expected, avg(abs(t.n - e.expected)) AS deviation
    FROM train t JOIN means e USING (wk, h, m) GROUP BY ALL
)
SELECT s.ts, s.n, p.expected, p.deviation
FROM slotted s JOIN profile p USING (wk, h, m)
WHERE s.ts > TIMESTAMP '2019-01-28 00:00:00' AND s.ts <= TIMESTAMP '2019-02-04 00:00:00'
  AND round(abs(s.n - p.expected) - p.deviation, 9) > 0
"""

INTERFACE_ANOMALY_DRIVERS_SQL = f"""
WITH outliers AS ({FLOW_BAND_ANOMALIES_SQL}),
{FIVE_MINUTE_CTE},
sent AS (
    SELECT make_timestamp((CAST(f[11] AS BIGINT) - ((CAST(f[11] AS BIGINT) % 300) + 300) % 300) * 1000000) AS ts, f[3] AS interface_id, count(*) AS n
    FROM flow_fields
    WHERE regexp_full_match(coalesce(f[11], ''), '-?[0-9]{{1,18}}') AND file_key NOT IN (SELECT file_key FROM nodata_files)
    GROUP BY ALL
),
training AS (
    SELECT isodow(ts) <= 5 AS wk, hour(ts) AS h, minute(ts) AS m, count(*) AS n_buckets
    FROM five_minute WHERE ts <= TIMESTAMP '2019-01-28 00:00:00' GROUP BY ALL
),
trained AS (
    SELECT isodow(ts) <= 5 AS wk, hour(ts) AS h, minute(ts) AS m, interface_id, sum(n) AS n
    FROM sent WHERE ts <= TIMESTAMP '2019-01-28 00:00:00' GROUP BY ALL
),
pairs AS (
    SELECT o.ts, CASE WHEN o.n > o.expected THEN 'high' ELSE 'low' END AS direction, i.interface_id,
           coalesce(s.n, 0) AS n_records, coalesce(u.n, 0) / t.n_buckets AS usual
    FROM outliers o CROSS JOIN (SELECT DISTINCT interface_id FROM sent) i
    JOIN training t ON t.wk = (isodow(o.ts) <= 5) AND t.h = hour(o.ts) AND t.m = minute(o.ts)
    LEFT JOIN sent s ON s.ts = o.ts AND s.interface_id = i.interface_id
    LEFT JOIN trained u ON u.wk = t.wk AND u.h = t.h AND u.m = t.m AND u.interface_id = i.interface_id
),
ranked AS (
    SELECT *, round(n_records - usual, 6) AS excess,
           row_number() OVER (PARTITION BY ts ORDER BY CASE direction WHEN 'high' THEN -1 ELSE 1 END * round(n_records - usual, 6), interface_id) AS driver_rank
    FROM pairs WHERE CASE direction WHEN 'high' THEN 1 ELSE -1 END * round(n_records - usual, 6) > 0
)
SELECT ts, CAST(driver_rank AS INTEGER) AS driver_rank, direction, interface_id, CAST(n_records AS BIGINT) AS n_records, usual, excess
FROM ranked WHERE driver_rank <= 10
"""

FLOW_RECORD_ARCHIVE_SQL = r"""
WITH records AS (
    SELECT file_key, line_no, string_split(trim(regexp_replace(line, '\s+', ' ', 'g')), ' ') AS f
    FROM flow_log_lines
    WHERE line_no >= 1 AND file_key NOT IN (SELECT file_key FROM flow_log_lines WHERE line_no = 1 AND contains(line, 'NODATA'))
),
valid AS (
    SELECT file_key, line_no, list_transform(f, lambda x: nullif(x, '-')) AS f FROM records
    WHERE len(f) = 14 AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS BIGINT) BETWEEN 0 AND 253402300799
      AND (f[12] = '-' OR (regexp_full_match(f[12], '-?[0-9]+') AND coalesce(TRY_CAST(f[12] AS BIGINT) BETWEEN 0 AND 253402300799, false)))
      AND len(list_filter([f[1], f[6], f[7], f[8]], lambda x: x <> '-' AND (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS INTEGER) IS NULL))) = 0
      AND len(list_filter([f[9], f[10]], lambda x: x <> '-' AND (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL))) = 0
)
SELECT file_key, line_no, CAST(f[1] AS INTEGER) AS version, f[2] AS account_id, f[3] AS interface_id, f[4] AS srcaddr, f[5] AS dstaddr,
       CAST(f[6] AS INTEGER) AS srcport, CAST(f[7] AS INTEGER) AS dstport, CAST(f[8] AS INTEGER) AS protocol,
       CAST(f[9] AS BIGINT) AS packets, CAST(f[10] AS BIGINT) AS bytes, make_timestamp(CAST(f[11] AS BIGINT) * 1000000) AS start_time,
       make_timestamp(CAST(f[12] AS BIGINT) * 1000000) AS end_time, f[13] AS action, f[14] AS log_status,
       CAST(make_timestamp(CAST(f[11] AS BIGINT) * 1000000) AS DATE) AS day
FROM valid
"""

ORDERED_MINUTE_SERIES_SQL = f"""
WITH {MINUTE_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY minute) AS BIGINT) AS position, minute, CAST(n AS BIGINT) AS n
FROM minute_counts
"""

SERIES_TIME_SLICE_SQL = f"""
WITH {FIVE_MINUTE_CTE}
SELECT ts, n FROM five_minute
WHERE ts >= TIMESTAMP '2019-01-14 00:00:00' AND ts < TIMESTAMP '2019-01-21 00:00:00'
"""

MINUTE_COUNTS_WITH_WEEKDAY_SQL = f"""
WITH {MINUTE_COUNTS_CTE}
SELECT strftime(minute, '%Y-%m-%d_%H-%M') AS minute_key, CAST(n AS BIGINT) AS n,
       strftime(minute, '%A') AS weekday, CAST(isodow(minute) - 1 AS INTEGER) AS weekday_id,
       concat_ws(';', strftime(minute, '%Y-%m-%d_%H-%M'), CAST(n AS VARCHAR), strftime(minute, '%A'),
                 CAST(isodow(minute) - 1 AS VARCHAR)) AS line
FROM minute_counts
"""

BACKWARD_SMOOTHED_SERIES_SQL = f"""
WITH {FIVE_MINUTE_CTE},
ordered AS (SELECT ts, n, first_value(n) OVER (ORDER BY ts) AS first_n FROM five_minute)
SELECT ts, n,
       (sum(n) OVER w + (5 - count(n) OVER w) * first_n) / 5.0 AS smoothed
FROM ordered
WINDOW w AS (ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

SPLIT_BY_FRACTION_SQL = f"""
WITH {FIVE_MINUTE_CTE},
positions AS (
    SELECT ts, n, row_number() OVER (ORDER BY ts) - 1 AS position, count(*) OVER () AS total FROM five_minute
),
labelled AS (
    SELECT ts, n, position,
           CASE WHEN position >= 3000 AND position < round_even(0.8 * total, 0) THEN 'train'
                WHEN position >= round_even(0.8 * total, 0) + 1 THEN 'test' END AS split
    FROM positions
)
SELECT ts, n, CAST(position AS BIGINT) AS position, split FROM labelled WHERE split IS NOT NULL
"""

WEEKLY_OVERLAY_SQL = f"""
WITH {FIVE_MINUTE_CTE},
weekly AS (SELECT ts, n, CAST(ts AS DATE) - CAST(isodow(ts) - 1 AS INTEGER) AS week_start FROM five_minute),
weeks AS (
    SELECT week_start, CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS week_index
    FROM (SELECT DISTINCT week_start FROM weekly)
)
SELECT w.week_start, k.week_index,
       CAST(row_number() OVER (PARTITION BY w.week_start ORDER BY w.ts) - 1 AS INTEGER) AS position, w.ts, w.n
FROM weekly w JOIN weeks k USING (week_start)
WHERE k.week_index <= 4
"""
