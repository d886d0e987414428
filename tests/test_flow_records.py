"""The typed record tables: every data line of the files that count is in one of them, also after a rerun."""

import gzip

from trafficlens.plans import flows
from trafficlens.sources import flow_logs

# Made-up records: the first three are valid, one of them late on the day before.
GOOD = ["2 1 eni-1 10.0.0.1 10.0.0.2 1 2 6 1 40 1546300805 1546300860 ACCEPT OK", "2  1 eni-1 - - - - - - - 1546300806\t- - NODATA ", "2 1 eni-1 a b 1 2 6 1 40 1546300799 1546300860 ACCEPT OK"]
BAD = ["", "2 1 eni-1 a b 1 2 6 1 40 - 1546300860 ACCEPT OK", "2 1 eni-1 a b 1 2 6 1 40 1546300805 1546300860 ACCEPT OK more",
       "2 1 eni-1 a b 3000000000 2 6 1 40 1546300805 1546300860 ACCEPT OK", "2 1 eni-1 a b 1.5 2 6 1 40 1546300805 1546300860 ACCEPT OK",
       "2 1 eni-1 a b 1 2 6 1 40 1546300805 1546300860000 ACCEPT OK", "2 1 eni-1 a b 1 2 6 1 40 -5 1546300860 ACCEPT OK"]


def test_stored_records(spark, tmp_path):
    def write(name, lines):
        file = tmp_path / "in/flowlogs/1/2019/01/01" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(file, "wt") as out:
            out.write("\n".join(["header", *lines]) + "\n")

    def stored():
        tables = flows.store_flow_records(flow_logs.read_flow_log_files(spark, str(tmp_path / "in")), str(tmp_path / "out"))
        return [sorted(t.read(spark).select("file_key", "line_no", "day").collect()) for t in tables.values()]

    write("a.log.gz", GOOD + BAD)
    write("b.log.gz", ["2 1 eni-1 - - - - - - - 1546300800 1546300860 - NODATA", *GOOD])
    records, quarantine = stored()
    assert [(r.line_no, r.day) for r in records] == [(1, "2019-01-01"), (2, "2019-01-01"), (3, "2018-12-31")]
    assert [(r.line_no, r.day) for r in quarantine] == [(i, "2019-01-01") for i in range(4, 4 + len(BAD))]
    assert stored() == [records, quarantine]

    # A further file adds to the days that others are in.
    write("c.log.gz", GOOD[2:] + BAD[:1])
    more = stored()
    assert [len(rows) for rows in more] == [4, len(BAD) + 1] and set(records) < set(more[0])


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("a.log", 1, "2 - eni-1 - - - - - - - 5 - - OK", None)], "file_key string, line_no int, line string, landed_at timestamp")
    plan = flow_logs.typed_records(lines).where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
