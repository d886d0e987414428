"""Raw files as they land: the readers must give the same rows as the landed tables."""

import gzip

from trafficlens.sources import buckets, flow_logs, inbox


def test_gzip_flow_log(spark, tmp_path):
    record = "2 1 eni-1 10.0.0.1 10.0.0.2 1 2 6 1 40 {} 1546300860 ACCEPT OK"
    lines = ["header", record.format(1546300805), record.format("1546300805000000"), record.format("-"), record.format(1546300806)]
    (tmp_path / "flowlogs/1").mkdir(parents=True)
    with gzip.open(tmp_path / "flowlogs/1/a.log.gz", "wt") as file:
        file.write("\n".join(lines) + "\n")
    rows = flow_logs.read_flow_log_files(spark, str(tmp_path))
    assert [(r.file_key, r.line_no, r.line) for r in rows.orderBy("line_no").collect()] == [("flowlogs/1/a.log.gz", i, x) for i, x in enumerate(lines)]
    starts = flow_logs.data_lines(rows).orderBy("line_no").select("start", flow_logs.minute_of(flow_logs.F.col("start")).alias("minute")).collect()
    assert [r.start for r in starts] == [1546300805, None, None, 1546300806] and starts[1].minute is None


def test_nested_inbox_file(spark, tmp_path):
    (tmp_path / "inbox/shop/2019/01/01").mkdir(parents=True)
    (tmp_path / "inbox/shop/2019/01/01/data-1.csv").write_text("2019-01-01 00:00:00,5\n2019-01-01 00:05:00,n/a\n")
    points, bad = inbox.series_lines(inbox.read_inbox_files(spark, str(tmp_path)))
    assert [(r.file_key, r.line_no, r.value) for r in points.collect()] == [("inbox/shop/2019/01/01/data-1.csv", 0, 5.0)]
    assert bad.count() == 1


def test_bucket_file(spark, tmp_path):
    (tmp_path / "site/streamed2019/01/02/03-40.bucket").parent.mkdir(parents=True)
    (tmp_path / "site/streamed2019/01/02/03-40.bucket").write_text("GET / 200 1\nGET / 200 2")
    counts, _ = buckets.count_per_file(buckets.read_bucket_files(spark, str(tmp_path)))
    assert [(r.site, str(r.ts), r.n_requests) for r in counts.collect()] == [("site", "2019-01-02 03:40:00", 2)]
