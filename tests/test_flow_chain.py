"""Every flow record is scored in its minute or listed as late, however the files arrive."""

import datetime as dt

from pyspark.sql import functions as F

from trafficlens.streaming import chain

FOREST = {"trees": 5, "sample_size": 16}


def drop(spark, path, files):
    """Write one drop of made-up flow-log files: (account, number, arrival, start times)."""
    rows = []
    for account, number, landed, starts in files:
        key = f"flowlogs/{account}/2019/01/01/{number}.log.gz"
        lines = ["header", *(f"2 {account} eni 10.0.0.1 10.0.0.2 1 2 6 1 1 {int(s.replace(tzinfo=dt.timezone.utc).timestamp())} 0 ACCEPT OK" for s in starts)]
        rows += [(key, i, line, landed) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_key string, line_no int, line string, landed_at timestamp").coalesce(1).write.mode("append").parquet(path)


def at(hour, minute=0, day=1):
    return dt.datetime(2019, 1, day, hour, minute)


def test_each_minute_is_ranked_in_its_arrival_second(spark, scratch):
    early, late = [at(9, m) for m in range(6)], [at(3, m) for m in range(4)]
    drop(spark, f"{scratch}/in", [("a", 1, at(10), early), ("b", 2, at(10), early)])
    drop(spark, f"{scratch}/in", [("a", 3, at(11), late + late)])
    found = chain.run_chain(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1, **FOREST).collect()
    assert {(r.partition_key, r.dateminute, r.number_of_requests) for r in found} == (
        {(k, 201901010900 + m, 1) for k in "ab" for m in range(6)} | {("a", 201901010300 + m, 2) for m in range(4)})
    ranks = {}
    for r in found:
        ranks.setdefault(r.bucket, []).append(r.score_rank)
    assert {k: sorted(v) for k, v in ranks.items()} == {at(10): list(range(1, 13)), at(11): [1, 2, 3, 4]}
    assert spark.read.parquet(f"{scratch}/out/late").isEmpty()


def test_records_for_closed_minutes_are_listed_as_late(spark, scratch):
    run = lambda finish: chain.run_chain(spark, f"{scratch}/in", f"{scratch}/out", finish=finish, **FOREST)
    drop(spark, f"{scratch}/in", [("a", 1, at(10), [at(9, m) for m in range(6)])])
    assert run(True).count() == 6
    drop(spark, f"{scratch}/in", [("a", 2, at(12), [at(9, 2), at(9, 2), at(8)])])
    assert run(True).agg(F.sum("number_of_requests")).first()[0] == 6
    late = spark.read.parquet(f"{scratch}/out/late").collect()
    assert {(r.account, r.minute, r.n) for r in late} == {("a", at(9, 2), 2), ("a", at(8), 1)}
