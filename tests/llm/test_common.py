"""Stored intermediate tables."""

import time

from pyspark.sql import functions as F

from trafficlens.llm.common import DROP_SHUFFLES, stored


def shuffled_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_a_stored_table_leaves_no_shuffled_data(spark):
    before, setting = shuffled_files(spark), spark.conf.get(DROP_SHUFFLES)
    table = stored(spark.range(10000).groupBy((F.col("id") % 100).alias("part")).count(), "counts")
    until = time.time() + 20
    while shuffled_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled_files(spark) - before
    assert table.agg(F.sum("count")).first()[0] == 10000
    assert spark.conf.get(DROP_SHUFFLES) == setting
