"""Publishing minutes: each is sent once, whatever is delivered again and however often the job stops."""

import datetime as dt
import json

from trafficlens.sources.tables import INBOX_LINES
from trafficlens.streaming.publish import start_minute_publisher


def test_minutes_are_sent_once(spark, scratch):
    def land(name, *minutes):
        lines = ["id;count;weekday;weekdayId", *(f"2019-01-01_00-{m:02};{m};Tuesday;1" for m in minutes), "no minute"]
        rows = [(f"minutes/{name}/weekday-counts-1.csv", i, line, dt.datetime(2019, 1, 1)) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, INBOX_LINES).write.mode("append").parquet(f"{scratch}/in")

    def publish():
        query = start_minute_publisher(spark, f"{scratch}/in", "json", f"{scratch}/progress", 1, path=f"{scratch}/out")
        query.awaitTermination()
        rows = spark.read.schema("key string, value string").json(f"{scratch}/out").collect()
        return sorted((r.key, json.loads(r.value)["dateminute"][-2:]) for r in rows)

    land("shop", 1, 2, 2)
    assert publish() == [("shop", "01"), ("shop", "02")]
    land("shop", 2, 3)
    land("news", 1)
    expected = [("news", "01"), ("shop", "01"), ("shop", "02"), ("shop", "03")]
    assert publish() == expected and publish() == expected
