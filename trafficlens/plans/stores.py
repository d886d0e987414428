"""Jobs over buckets, inbox files, key-value puts, stream records and scored deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions import timefn
from trafficlens.operators import detect, seasonal
from trafficlens.operators.series import prepare_features
from trafficlens.sinks import writers
from trafficlens.sources import buckets as bk
from trafficlens.sources import inbox as ib
from trafficlens.sources import kv_items as kv
from trafficlens.sources import records as rc
from trafficlens.sources.tables import read_table

# --- request buckets -------------------------------------------------------


def bucket_request_counts(spark: SparkSession, root: str) -> DataFrame:
    counts, _ = bk.count_per_file(read_table(spark, root, "bucket_objects"))
    return counts


def first_file_counts(spark: SparkSession, root: str, n: int = 31) -> DataFrame:
    """The first ``n`` bucket files of each site and day in key (listing) order."""
    counts = bucket_request_counts(spark, root).withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("site", "day").orderBy("object_key")
    return counts.withColumn("ordinal", F.row_number().over(w).cast("int")).where(F.col("ordinal") <= n).select(
        "site", "day", "ordinal", "object_key", "n_requests"
    )


def daily_documents(counts: DataFrame) -> DataFrame:
    """One JSON object per (site, day) mapping each bucket time to its count, keys ascending.

    A day holds at most 144 ten-minute buckets per site, so each document is bounded.
    """
    per_day = counts.withColumn("day", F.to_date("ts")).groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.sum("n_requests").cast("bigint").alias("total"),
        F.sort_array(F.collect_list(F.struct(F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("k"),
                                             F.col("n_requests").alias("v")))).alias("_pts"),
    )
    return per_day.select("site", "day", "n_buckets", "total",
                          F.to_json(F.map_from_entries("_pts")).alias("document"))


def daily_count_documents(spark: SparkSession, root: str) -> DataFrame:
    return daily_documents(bucket_request_counts(spark, root))


def run_bucket_counts(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Count requests per bucket object; quarantine bad keys; write daily JSON documents per site."""
    counts, quarantine = bk.count_per_file(read_table(spark, root, "bucket_objects"))
    out = output.rstrip("/")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    saved = spark.read.parquet(f"{out}/counts")
    daily_documents(saved).select("site", "document").write.mode("overwrite").partitionBy("site").text(
        f"{out}/documents")
    return {"counts": f"{out}/counts", "quarantine": f"{out}/quarantine", "documents": f"{out}/documents"}


# --- inbox CSV files -------------------------------------------------------


def inbox_series_read(spark: SparkSession, root: str) -> DataFrame:
    points, _ = ib.series_lines(read_table(spark, root, "inbox_lines"))
    return points


def source_series_union(spark: SparkSession, root: str) -> DataFrame:
    pts = inbox_series_read(spark, root)
    return pts.select(ib.source_of(F.col("file_key")).alias("source"), "ts", "value", "file_key", "line_no")


def forest_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    pts = inbox_series_read(spark, root)
    return prepare_features(pts, ["value"]).select("file_key", "line_no", "ts", "features")


def inbox_profile_training(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal baseline per source from all header-less ``inbox/`` files of that source."""
    lines = read_table(spark, root, "inbox_lines").where(F.col("file_key").startswith("inbox/"))
    if lines.isEmpty():
        raise ValueError("no inbox files to train on")
    pts, _ = ib.series_lines(lines)
    src = pts.select(ib.source_of(F.col("file_key")).alias("source"), "ts", "value")
    return seasonal.fit_seasonal_profile(src, keys=["source"], freq="5min").select(
        "source", "is_weekday", "hour", "minute", "n_points", "expected", "deviation"
    )


def minute_records(lines: DataFrame) -> DataFrame:
    """The minutes of landed count files, each with its stream ``record``."""
    fields = {"dateminute": "dateminute", "numberOfRequests": "number_of_requests", "weekdayString": "weekday_string", "weekdayId": "weekday_id"}
    return writers.to_stream_records(ib.minute_count_lines(lines), fields, "record")


def minute_record_publish(spark: SparkSession, root: str) -> DataFrame:
    return minute_records(read_table(spark, root, "inbox_lines"))


# --- key-value puts --------------------------------------------------------


def kv_item_flatten(spark: SparkSession, root: str) -> DataFrame:
    return kv.flatten_items(read_table(spark, root, "counter_puts"))


def kv_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    return kv.latest_items(read_table(spark, root, "counter_puts")).select(
        "table_name", "key", "put_id", "put_at", "item")


def counter_table_export(spark: SparkSession, root: str) -> DataFrame:
    return kv.export_counter_tables(read_table(spark, root, "counter_puts"))


def scores_table_export(spark: SparkSession, root: str) -> DataFrame:
    return kv.export_score_tables(read_table(spark, root, "counter_puts"))


def run_table_exports(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Write one headed CSV folder per counter table and per score table, plus the wide item export."""
    puts = read_table(spark, root, "counter_puts")
    out = output.rstrip("/")
    kv.export_counter_tables(puts).write.mode("overwrite").option("header", "true").partitionBy(
        "table_name").csv(f"{out}/counters")
    kv.export_score_tables(puts).write.mode("overwrite").option("header", "true").partitionBy(
        "table_name").csv(f"{out}/scores")
    kv.write_wide_csv(kv.flatten_items(puts), f"{out}/wide")
    return {"counters": f"{out}/counters", "scores": f"{out}/scores", "wide": f"{out}/wide"}


# --- compressed ingest records ----------------------------------------------


def ingest_record_decode(spark: SparkSession, root: str) -> DataFrame:
    return rc.decode_compressed_records(read_table(spark, root, "ingest_records")).select(
        "record_id", "batch_id", "partition_key", "result", "text", "data_out"
    )


def ingest_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    dec = rc.decode_compressed_records(read_table(spark, root, "ingest_records"))
    return rc.delivery_summary(dec).select("batch_id", "n_ok", "n_failed", "n")


def decoded_minute_records(spark: SparkSession, root: str) -> DataFrame:
    dec = rc.decode_compressed_records(read_table(spark, root, "ingest_records"))
    return rc.minute_records(dec).select(
        "partition_key", "dateminute", "minute", "number_of_requests", "weekday_string", "weekday_id",
        "record_id", "arrival_at"
    )


def stream_forest_features(spark: SparkSession, root: str) -> DataFrame:
    return rc.forest_features(decoded_minute_records(spark, root)).select(
        "partition_key", "dateminute", "seq", "features")


# --- scored deliveries -----------------------------------------------------


def _delivered(spark: SparkSession, root: str) -> DataFrame:
    return rc.parse_scored_records(read_table(spark, root, "scored_deliveries"))


def scored_record_delivery(spark: SparkSession, root: str) -> DataFrame:
    return _delivered(spark, root).select(
        "record_id", "batch_id", "partition_key", "result", "anomaly_score", "number_of_requests",
        "weekday_id", "dateminute"
    )


def _ok_scores(spark: SparkSession, root: str) -> DataFrame:
    return _delivered(spark, root).where((F.col("result") == "Ok") & F.col("anomaly_score").isNotNull())


def sigma_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    flagged = detect.sigma_anomalies(_ok_scores(spark, root), keys=["partition_key"], score="anomaly_score", k=k)
    return flagged.select("record_id", "partition_key", "dateminute", "anomaly_score", "cutoff")


def daily_sigma_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    rows = _ok_scores(spark, root).withColumn("ts", timefn.dateminute_ts(F.col("dateminute"))).where(
        F.col("ts").isNotNull())
    out = detect.daily_sigma_anomalies(rows, keys=["partition_key"], ts="ts", score="anomaly_score", k=k)
    return out.select("record_id", "partition_key", "day", "anomaly_score", "cutoff", "is_anomaly")


def threshold_anomalies(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    ok = _delivered(spark, root).where(F.col("result") == "Ok")
    return detect.threshold_anomalies(ok, threshold, score="anomaly_score").select(
        "record_id", "anomaly_score", "is_anomaly")


def latest_anomaly(spark: SparkSession, root: str) -> DataFrame:
    anomalies = sigma_anomalies(spark, root).withColumn("ts", timefn.dateminute_ts(F.col("dateminute")))
    top = detect.latest_anomaly(anomalies, keys=["partition_key"], ts="ts", score="anomaly_score",
                                tiebreak="record_id", order="dateminute")
    return top.select("partition_key", "record_id", "ts", "anomaly_score", "report")


def distinct_days(spark: SparkSession, root: str) -> DataFrame:
    ok = _delivered(spark, root).where(F.col("result") == "Ok")
    ts = timefn.dateminute_ts(F.col("dateminute"))
    return ok.select("partition_key", F.to_date(ts).alias("day")).where(F.col("day").isNotNull()).distinct()


def rank_delivered(ok: DataFrame) -> DataFrame:
    """Rank Ok rows per second of arrival, highest score first, nulls last, ties by record id."""
    ranked = detect.rank_scores(ok, F.date_trunc("second", F.col("arrival_at")), score="anomaly_score",
                                tiebreak="record_id")
    return ranked.select("bucket", "score_rank", "record_id", "partition_key", "dateminute", "anomaly_score")


def ranked_scores(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the per-second ranking over the whole table."""
    return rank_delivered(_delivered(spark, root).where(F.col("result") == "Ok"))


# --- reference SQL (DuckDB), the same results stated declaratively --------

BUCKET_COUNTS_CTE = r"""
bucket_parts AS (
    SELECT object_key, body,
           regexp_extract(object_key, 'streamed(\d{4})/(\d{2})/(\d{2})/(\d{2})-(\d{2})\.bucket$',
                          ['y', 'mo', 'd', 'h', 'mi']) AS p
    FROM bucket_objects WHERE suffix(object_key, '.bucket')
),
bucket_counts AS (
    SELECT object_key, split_part(object_key, '/', 1) AS site,
           try_strptime(p.y || p.mo || p.d || p.h || p.mi, '%Y%m%d%H%M') AS ts,
           CAST(length(body) - length(replace(body, chr(10), ''))
                + CASE WHEN length(body) > 0 AND NOT suffix(body, chr(10)) THEN 1 ELSE 0 END AS BIGINT) AS n_requests
    FROM bucket_parts WHERE p.y <> ''
)"""

BUCKET_REQUEST_COUNTS_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT object_key, site, ts, n_requests FROM bucket_counts WHERE ts IS NOT NULL
"""

FIRST_FILE_COUNTS_SQL = f"""
WITH {BUCKET_COUNTS_CTE},
numbered AS (
    SELECT site, CAST(ts AS DATE) AS day, object_key, n_requests,
           CAST(row_number() OVER (PARTITION BY site, CAST(ts AS DATE) ORDER BY object_key) AS INTEGER) AS ordinal
    FROM bucket_counts WHERE ts IS NOT NULL
)
SELECT site, day, ordinal, object_key, n_requests FROM numbered WHERE ordinal <= 31
"""

DAILY_COUNT_DOCUMENTS_SQL = f"""
WITH {BUCKET_COUNTS_CTE}
SELECT site, CAST(ts AS DATE) AS day, count(*) AS n_buckets, CAST(sum(n_requests) AS BIGINT) AS total,
       '{{' || string_agg('"' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '":' || CAST(n_requests AS VARCHAR), ','
                          ORDER BY ts) || '}}' AS document
FROM bucket_counts WHERE ts IS NOT NULL GROUP BY 1, 2
"""

INBOX_SERIES_CTE = r"""
inbox_parts AS (
    SELECT file_key, line_no, string_split(regexp_replace(line, '[\s\r]+$', ''), ',') AS p
    FROM inbox_lines
    WHERE starts_with(file_key, 'inbox/') OR (starts_with(file_key, 'history/') AND line_no >= 1)
),
inbox_typed AS (
    SELECT file_key, line_no,
           CASE WHEN len(p) = 2 AND regexp_full_match(p[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(p[1], '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN len(p) = 2 THEN TRY_CAST(p[2] AS DOUBLE) END AS value
    FROM inbox_parts
),
inbox_points AS (
    SELECT file_key, line_no, ts, value FROM inbox_typed
    WHERE ts IS NOT NULL AND value IS NOT NULL AND isfinite(value)
)"""

INBOX_SERIES_READ_SQL = f"""
WITH {INBOX_SERIES_CTE}
SELECT file_key, line_no, ts, value FROM inbox_points
"""

SOURCE_SERIES_UNION_SQL = f"""
WITH {INBOX_SERIES_CTE}
SELECT split_part(file_key, '/', 2) AS source, ts, value, file_key, line_no FROM inbox_points
"""

MINUTE_RECORD_PUBLISH_SQL = r"""
WITH parts AS (
    SELECT file_key, line_no, string_split(regexp_replace(line, '[\s\r]+$', ''), ';') AS p
    FROM inbox_lines WHERE starts_with(file_key, 'minutes/') AND line_no >= 1
),
valid AS (
    SELECT file_key, line_no, CAST(replace(replace(p[1], '_', ''), '-', '') AS BIGINT) AS dateminute,
           CAST(p[2] AS BIGINT) AS number_of_requests, p[3] AS weekday_string, CAST(p[4] AS INTEGER) AS weekday_id
    FROM parts
    WHERE len(p) = 4 AND regexp_full_match(p[1], '\d{4}-\d{2}-\d{2}_\d{2}-\d{2}')
      AND regexp_full_match(p[2], '-?\d{1,18}') AND regexp_full_match(p[4], '-?\d{1,18}')
)
SELECT file_key, line_no, dateminute, number_of_requests, weekday_string, weekday_id,
       json_object('dateminute', CAST(dateminute AS VARCHAR), 'numberOfRequests', CAST(number_of_requests AS VARCHAR),
                   'weekdayString', weekday_string, 'weekdayId', CAST(weekday_id AS VARCHAR))::VARCHAR AS record
FROM valid
"""

KV_ATTRIBUTES_CTE = r"""
kv_keys AS (
    SELECT put_id, table_name, put_at, item, unnest(json_keys(item)) AS k,
           unnest(generate_series(1, len(json_keys(item)))) AS ord
    FROM counter_puts
),
kv_attrs AS (
    SELECT put_id, table_name, put_at, trim(k) AS name, ord,
           coalesce(json_extract_string(json_extract(item, '$."' || k || '"'), '$.S'),
                    json_extract_string(json_extract(item, '$."' || k || '"'), '$.N')) AS text
    FROM kv_keys
),
kv_first AS (
    SELECT put_id, table_name, put_at, name, arg_min(text, ord) AS text
    FROM kv_attrs WHERE text IS NOT NULL GROUP BY ALL
)"""

COUNTER_TABLE_EXPORT_SQL = f"""
WITH {KV_ATTRIBUTES_CTE},
puts AS (
    SELECT p.put_id, p.table_name, p.put_at, i.text AS id, v.text AS value
    FROM counter_puts p
    JOIN kv_first i ON i.put_id = p.put_id AND i.name = 'id'
    LEFT JOIN kv_first v ON v.put_id = p.put_id AND v.name = 'value'
    WHERE suffix(p.table_name, '-minute-counts')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY put_at DESC, put_id DESC) AS r FROM puts
)
SELECT table_name, id, value, put_at, put_id FROM ranked WHERE r = 1
"""

SCORES_TABLE_EXPORT_SQL = f"""
WITH {KV_ATTRIBUTES_CTE},
puts AS (
    SELECT p.put_id, p.table_name, p.put_at, d.text AS dateminute,
           TRY_CAST(s.text AS DOUBLE) AS score, TRY_CAST(n.text AS BIGINT) AS number_of_requests,
           TRY_CAST(w.text AS INTEGER) AS weekday_id
    FROM counter_puts p
    JOIN kv_first d ON d.put_id = p.put_id AND d.name = 'dateminute'
    LEFT JOIN kv_first s ON s.put_id = p.put_id AND s.name = 'anomaly_score'
    LEFT JOIN kv_first n ON n.put_id = p.put_id AND n.name = 'number_of_requests'
    LEFT JOIN kv_first w ON w.put_id = p.put_id AND w.name = 'weekday_id'
    WHERE suffix(p.table_name, '-scores')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, dateminute ORDER BY put_at DESC, put_id DESC) AS r
    FROM puts
)
SELECT table_name, dateminute, CASE WHEN isnan(score) THEN NULL ELSE score END AS anomaly_score,
       number_of_requests, weekday_id, put_id
FROM ranked WHERE r = 1
"""

SCORED_CTE = r"""
scored_text AS (
    SELECT record_id, batch_id, partition_key, arrival_at,
           try(decode(from_base64(regexp_replace(data, '\s+', '', 'g')))) AS j
    FROM scored_deliveries
),
scored_ok AS (
    SELECT *, CASE WHEN coalesce(json_valid(j), false) THEN
                  CASE WHEN json_type(j) = 'OBJECT' THEN
                      json_exists(j, '$.ANOMALY_SCORE') AND json_exists(j, '$.numberOfRequests')
                      AND json_exists(j, '$.weekdayId') AND json_exists(j, '$.dateminute')
                  ELSE false END
              ELSE false END AS ok
    FROM scored_text
),
delivered AS (
    SELECT record_id, batch_id, partition_key, arrival_at,
           CASE WHEN ok THEN 'Ok' ELSE 'DeliveryFailed' END AS result,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.ANOMALY_SCORE') AS DOUBLE) END AS anomaly_score,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.numberOfRequests') AS BIGINT) END AS number_of_requests,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.weekdayId') AS INTEGER) END AS weekday_id,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.dateminute') AS BIGINT) END AS dateminute
    FROM scored_ok
),
ok_scores AS (
    SELECT *, CASE WHEN dateminute BETWEEN 100001010000 AND 999912312359
                   THEN try_strptime(CAST(dateminute AS VARCHAR), '%Y%m%d%H%M') END AS ts
    FROM delivered WHERE result = 'Ok'
),
source_cutoffs AS (
    SELECT partition_key, avg(anomaly_score) + 3 * stddev_pop(anomaly_score) AS cutoff
    FROM ok_scores WHERE anomaly_score IS NOT NULL GROUP BY 1
),
sigma AS (
    SELECT o.record_id, o.partition_key, o.dateminute, o.anomaly_score, c.cutoff, o.ts
    FROM ok_scores o JOIN source_cutoffs c USING (partition_key)
    WHERE o.anomaly_score IS NOT NULL AND o.anomaly_score > c.cutoff
)"""

SCORED_RECORD_DELIVERY_SQL = f"""
WITH {SCORED_CTE}
SELECT record_id, batch_id, partition_key, result, anomaly_score, number_of_requests, weekday_id, dateminute
FROM delivered
"""

SIGMA_ANOMALIES_SQL = f"""
WITH {SCORED_CTE}
SELECT record_id, partition_key, dateminute, anomaly_score, cutoff FROM sigma
"""

DAILY_SIGMA_ANOMALIES_SQL = f"""
WITH {SCORED_CTE},
daily AS (
    SELECT record_id, partition_key, CAST(ts AS DATE) AS day, anomaly_score FROM ok_scores
    WHERE anomaly_score IS NOT NULL AND ts IS NOT NULL
),
cut AS (
    SELECT partition_key, day, avg(anomaly_score) + 3 * stddev_pop(anomaly_score) AS cutoff FROM daily GROUP BY 1, 2
)
SELECT d.record_id, d.partition_key, d.day, d.anomaly_score, c.cutoff, d.anomaly_score > c.cutoff AS is_anomaly
FROM daily d JOIN cut c USING (partition_key, day)
"""

THRESHOLD_ANOMALIES_SQL = f"""
WITH {SCORED_CTE}
SELECT record_id, anomaly_score, anomaly_score > 0.5 AS is_anomaly FROM ok_scores
"""

DISTINCT_DAYS_SQL = f"""
WITH {SCORED_CTE}
SELECT DISTINCT partition_key, CAST(ts AS DATE) AS day FROM ok_scores WHERE ts IS NOT NULL
"""

LATEST_ANOMALY_SQL = f"""
WITH {SCORED_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY partition_key
                                 ORDER BY dateminute DESC, anomaly_score DESC, record_id ASC) AS r
    FROM sigma
)
SELECT partition_key, record_id, ts, anomaly_score,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || '---' || CAST(anomaly_score AS VARCHAR) AS report
FROM ranked WHERE r = 1
"""

FOREST_FEATURE_ROWS_SQL = f"""
WITH {INBOX_SERIES_CTE}
SELECT file_key, line_no, ts, [round_even(value * 1000, 0) / 1000] AS features FROM inbox_points
"""

INBOX_PROFILE_TRAINING_SQL = f"""
WITH {INBOX_SERIES_CTE},
slotted AS (
    SELECT split_part(file_key, '/', 2) AS source, isodow(ts) <= 5 AS is_weekday,
           CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, value
    FROM inbox_points WHERE starts_with(file_key, 'inbox/')
),
means AS (
    SELECT source, is_weekday, hour, minute, count(*) AS n_points, avg(value) AS expected
    FROM slotted GROUP BY ALL
)
SELECT s.source, s.is_weekday, s.hour, s.minute, CAST(any_value(m.n_points) AS BIGINT) AS n_points,
       any_value(m.expected) AS expected, avg(abs(s.value - m.expected)) AS deviation
FROM slotted s JOIN means m USING (source, is_weekday, hour, minute)
GROUP BY s.source, s.is_weekday, s.hour, s.minute
"""

KV_LATEST_UPSERT_SQL = f"""
WITH {KV_ATTRIBUTES_CTE},
keyed AS (
    SELECT p.table_name, k.text AS key, p.put_id, p.put_at, p.item
    FROM counter_puts p
    JOIN kv_first k ON k.put_id = p.put_id
     AND k.name = CASE WHEN suffix(p.table_name, '-scores') THEN 'dateminute'
                       WHEN suffix(p.table_name, '-minute-counts') THEN 'id' END
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key ORDER BY put_at DESC, put_id DESC) AS r FROM keyed
)
SELECT table_name, key, put_id, put_at, item FROM ranked WHERE r = 1
"""
