"""Landed tables and raw CSV files give the same anomalies, in every series folder."""

import os

from pyspark.sql import functions as F
from trafficlens.sources import inbox as ib
from trafficlens.streaming import inbox


def series_file(root, name, header, level):
    """Write a made-up series around ``level`` with one outlier and one line that is no number."""
    values = [level + i % 7 for i in range(60)]
    values[40] = level * 9
    lines = [f"2019-01-01 {i // 12:02}:{i % 12 * 5:02}:00,{v}" for i, v in enumerate(values)] + ["2019-01-01 09:00:00,12d"]
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w") as f:
        f.write("\n".join([header] * bool(header) + lines) + "\n")


def test_raw_files_as_landed_lines(spark, scratch):
    root = f"{scratch}/in"
    series_file(root, "inbox/a/2019/01/01/data-1.csv", "", 100)
    series_file(root, "history/a/counts-1.csv", "Datetime,Count", 5000)
    lines = ib.read_inbox_files(spark, root).persist()
    _, invalid = ib.series_lines(lines)
    assert invalid.where(F.col("line").endswith("12d")).count() == 2
    forests = inbox.train_source_forests(lines, trees=10, sample_size=32).persist()
    expected = inbox.score_files(lines, forests).select("file_key", "ts", "value").collect()
    assert {(r.file_key.split("/")[0], r.value) for r in expected} == {("inbox", 900.0), ("history", 45000.0)}
    inbox.start_csv_file_monitor(spark, root, f"{scratch}/archive", forests, f"{scratch}/out").awaitTermination()
    found = spark.read.parquet(f"{scratch}/out/anomalies").select("file_key", "ts", "value").collect()
    assert sorted(found) == sorted(expected)


def test_small_series_take_one_copy_of_their_forest(spark, scratch):
    series_file(scratch, "inbox/a/2019/01/01/data-1.csv", "", 100)
    lines = ib.read_inbox_files(spark, scratch)
    scored = inbox.score_files(lines, inbox.train_source_forests(lines, trees=10, sample_size=32))
    plan = scored._jdf.queryExecution().analyzed().toString()
    assert "greatest(1, cast(ceil" in plan.lower() or "greatest(cast(1 as bigint), ceil" in plan.lower()
    assert [r.value for r in scored.collect()] == [900.0]
