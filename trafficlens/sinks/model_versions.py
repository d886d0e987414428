"""Saved versions of a model, each in force from a time on until the next one is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.timefn import to_utc_datetime
from trafficlens.sinks.snapshots import SnapshotTable

# As text, versions sort by time.
_PYTHON_TIME, _SPARK_TIME = "%Y-%m-%d %H:%M:%S", "yyyy-MM-dd HH:mm:ss"


class ModelStore:
    """Model tables by the time, to the second, from which they are in force.

    Saving a version again replaces it. A save that stops halfway changes nothing. Reading one
    version reads its files only.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.columns = schema.names
        self.table = SnapshotTable(path, T.StructType([*schema.fields, T.StructField("version", T.StringType())]), "version")

    def save(self, model: DataFrame, since: Column | str | dt.datetime) -> None:
        """Save the rows of ``model`` under ``since``; a column may spread them over many versions."""
        if not isinstance(since, Column):
            since = F.lit(to_utc_datetime(since))
        rows = model.withColumn("version", F.date_format(since, _SPARK_TIME))
        self.table.replace(rows, self.table.touched(rows))

    def versions(self, spark: SparkSession) -> list[str]:
        return sorted(self.table.partitions(spark))

    def as_of(self, spark: SparkSession, time: str | dt.datetime) -> DataFrame:
        """The model in force at ``time``."""
        at = to_utc_datetime(time).strftime(_PYTHON_TIME)
        saved = [v for v in self.versions(spark) if v <= at]
        if not saved:
            raise LookupError(f"no model was in force at {at}")
        return self.table.read(spark, saved[-1:]).select(self.columns)

    def in_force(self, rows: DataFrame, keys: Sequence[str], time: Column) -> DataFrame:
        """Add to each row the newest ``version`` that its keys have at ``time``; rows without one are left out."""
        saved = self.table.read(rows.sparkSession).groupBy(*keys).agg(F.collect_set("version").alias("_versions"))
        upto = F.date_format(time, _SPARK_TIME)
        known = rows.join(saved, list(keys)).withColumn("version", F.array_max(F.filter("_versions", lambda v: v <= upto)))
        return known.where("version IS NOT NULL").drop("_versions")
