"""Stored deliveries must not depend on how records fall into micro-batches."""

import pytest
from pyspark.sql import functions as F

from trafficlens.sources import records
from trafficlens.streaming import scores


@pytest.fixture()
def drops(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/scored_deliveries.parquet")
    table.repartition(4, "record_id").write.parquet(f"{scratch}/drops")
    return table, f"{scratch}/drops", scratch


def good(table):
    rows = records.parse_scored_records(table).where(F.col("result") == "Ok")
    return rows.withColumn("bucket", F.date_trunc("second", "arrival_at"))


def test_ranking_over_several_batches(spark, drops):
    table, source, out = drops
    found = scores.run_ranked_scores(spark, source, f"{out}/ranked", f"{out}/ckpt", max_files_per_trigger=1)
    whole = scores.rank_rows(good(table)).select("bucket", "score_rank", "record_id")
    assert sorted(found.select("bucket", "score_rank", "record_id").collect()) == sorted(whole.collect())


def test_delivery_store_over_several_batches(spark, drops):
    table, source, out = drops
    one = scores.run_delivery_store(spark, source, f"{out}/one", f"{out}/ckpt-one")
    four = scores.run_delivery_store(spark, source, f"{out}/four", f"{out}/ckpt-four", max_files_per_trigger=1)
    assert four.count() == one.count() > 0
    assert four.select(one.columns).exceptAll(one).count() == 0
