"""Stream transport records: compressed per-minute counts in, scored records out.

Ingest records carry base64 of gzip- or zlib-compressed JSON. Spark has no
built-in inflate, so decoding is a vectorised pandas UDF (one Arrow batch per
call) -- the per-record preprocessor of the ingest job. Everything after the
decode is built-in JSON and date expressions.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import timefn
from trafficlens.operators.series import round_half_even
from trafficlens.sinks.writers import latest_by_key

DECODED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("data_out", T.StringType()),
])

_SPACE = re.compile(rb"\s+")


def inflate(payload: bytes) -> bytes | None:
    """Inflate a complete gzip stream, or failing that a complete zlib stream; None otherwise."""
    for wbits in (16 + zlib.MAX_WBITS, zlib.MAX_WBITS):
        d = zlib.decompressobj(wbits)
        try:
            out = d.decompress(payload) + d.flush()
        except zlib.error:
            continue
        if d.eof and not d.unused_data:
            return out
    return None


def decode_one(data: str | None) -> tuple[bool, str | None, str | None]:
    if data is None:
        return False, None, None
    try:
        raw = base64.b64decode(_SPACE.sub(b"", data.encode("ascii")), validate=True)
    except (binascii.Error, ValueError, UnicodeEncodeError):
        return False, None, None
    out = inflate(raw)
    if out is None:
        return False, None, None
    return True, out.decode("utf-8", errors="replace"), base64.b64encode(out).decode("ascii")


@F.pandas_udf(DECODED)
def decode_payload(data: pd.Series) -> pd.DataFrame:
    """base64 (line breaks ignored) -> inflate -> ``(ok, text, data_out)`` per record."""
    rows = [decode_one(d) for d in data]
    return pd.DataFrame(rows, columns=["ok", "text", "data_out"])


def decode_compressed_records(records: DataFrame) -> DataFrame:
    """Mark each record ``Ok`` or ``ProcessingFailed``; failed payloads pass through unchanged."""
    dec = records.withColumn("_d", decode_payload(F.col("data")))
    ok = F.col("_d.ok")
    return dec.select(
        "record_id", "batch_id", "partition_key", "arrival_at",
        F.when(ok, F.lit("Ok")).otherwise(F.lit("ProcessingFailed")).alias("result"),
        F.when(ok, F.col("_d.text")).alias("text"),
        F.when(ok, F.col("_d.data_out")).otherwise(F.col("data")).alias("data_out"),
    )


def delivery_summary(decoded: DataFrame, batch: str = "batch_id", ok_value: str = "Ok") -> DataFrame:
    """Per delivery batch: successful, failed and all records."""
    is_ok = F.col("result") == F.lit(ok_value)
    return decoded.groupBy(batch).agg(
        F.count_if(is_ok).alias("n_ok"), F.count_if(~is_ok).alias("n_failed"), F.count(F.lit(1)).alias("n")
    )


MINUTE_RECORD = T.StructType([
    T.StructField("dateminute", T.StringType()),
    T.StructField("numberOfRequests", T.StringType()),
    T.StructField("weekdayString", T.StringType()),
    T.StructField("weekdayId", T.StringType()),
])


def minute_records(decoded: DataFrame) -> DataFrame:
    """Ok records -> typed per-minute rows, keeping the first arrival of each re-sent minute.

    Valid when ``dateminute`` is a valid ``yyyyMMddHHmm`` and both counts are
    integers. Per ``(partition_key, dateminute)`` the earliest ``arrival_at`` wins,
    ties to the smaller ``record_id`` (a partial-aggregating ``min_by``).
    """
    rec = F.from_json(F.col("text"), MINUTE_RECORD)
    rows = decoded.where(F.col("result") == "Ok").select(
        "partition_key", "record_id", "arrival_at", rec.alias("r")
    )
    dm_text = F.col("r.dateminute")
    dm = F.when(dm_text.rlike(r"^\d{12}$"), dm_text.try_cast("bigint"))
    n_text, wd_text = F.col("r.numberOfRequests"), F.col("r.weekdayId")
    typed = rows.select(
        "partition_key", "record_id", "arrival_at",
        dm.alias("dateminute"),
        F.when(n_text.rlike(r"^-?\d{1,18}$"), n_text.try_cast("bigint")).alias("number_of_requests"),
        F.col("r.weekdayString").alias("weekday_string"),
        F.when(wd_text.rlike(r"^-?\d{1,9}$"), wd_text.try_cast("int")).alias("weekday_id"),
    ).withColumn("minute", timefn.dateminute_ts(F.col("dateminute")))
    valid = typed.where(
        F.col("minute").isNotNull() & F.col("number_of_requests").isNotNull() & F.col("weekday_id").isNotNull()
    )
    first = valid.groupBy("partition_key", "dateminute").agg(
        F.min_by(F.struct("minute", "number_of_requests", "weekday_string", "weekday_id", "record_id", "arrival_at"),
                 F.struct("arrival_at", "record_id")).alias("_w")
    )
    return first.select("partition_key", "dateminute", "_w.*")


def forest_features(minutes: DataFrame, keys=("partition_key",)) -> DataFrame:
    """Three-feature rows ``[dateminute, weekday_id, number_of_requests]`` with a per-source sequence."""
    from pyspark.sql import Window

    k = list(keys)
    feats = F.array(*[round_half_even(F.col(c)) for c in ("dateminute", "weekday_id", "number_of_requests")])
    rows = minutes.dropna(subset=["dateminute", "weekday_id", "number_of_requests"])
    return rows.select(
        *k, "dateminute",
        F.row_number().over(Window.partitionBy(*k).orderBy("dateminute")).cast("bigint").alias("seq"),
        feats.alias("features"),
        *[c for c in ("minute", "number_of_requests", "weekday_id") if c in minutes.columns],
    )


SCORED_FIELDS = ("ANOMALY_SCORE", "numberOfRequests", "weekdayId", "dateminute")


def parse_scored_records(records: DataFrame) -> DataFrame:
    """Base64 JSON scored records -> ``Ok`` with typed values, or ``DeliveryFailed``.

    Ok needs an object with all four fields present (a null value still counts).
    """
    text = F.try_to_binary(F.regexp_replace(F.col("data"), r"\s+", ""), F.lit("base64")).cast("string")
    obj = F.from_json(text, T.MapType(T.StringType(), T.StringType()))
    present = F.lit(True)
    for f in SCORED_FIELDS:
        present = present & F.coalesce(F.map_contains_key(obj, F.lit(f)), F.lit(False))
    ok = obj.isNotNull() & present
    typed = records.withColumn("_o", obj).withColumn("_ok", ok)
    o = F.col("_o")
    return typed.select(
        "record_id", "batch_id", "partition_key", "arrival_at",
        F.when(F.col("_ok"), F.lit("Ok")).otherwise(F.lit("DeliveryFailed")).alias("result"),
        F.when(F.col("_ok"), o["ANOMALY_SCORE"].try_cast("double")).alias("anomaly_score"),
        F.when(F.col("_ok"), o["numberOfRequests"].try_cast("bigint")).alias("number_of_requests"),
        F.when(F.col("_ok"), o["weekdayId"].try_cast("int")).alias("weekday_id"),
        F.when(F.col("_ok"), o["dateminute"].try_cast("bigint")).alias("dateminute"),
        F.when(F.col("_ok"), o["ANOMALY_EXPLANATION"]).alias("explanation"),
    )


def store_scored(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Upsert Ok rows by ``(partition_key, dateminute)``; the latest ``arrival_at`` wins."""
    ok = delivered.where(F.col("result") == "Ok").drop("result")
    from trafficlens.sinks.writers import upsert_by_key

    return upsert_by_key(current, ok, ["partition_key", "dateminute"], ["arrival_at", "record_id"])


__all__ = [
    "decode_compressed_records", "delivery_summary", "minute_records", "forest_features",
    "parse_scored_records", "store_scored", "latest_by_key",
]
