"""Batch files as they are written: odd literals, broken texts, and the tables made from a folder of them."""

import ast
import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trafficlens.functions.literals import literal_to_json
from trafficlens.plans import metrics
from trafficlens.sources import metric_batches as mb

POINT = "{'Timestamp': datetime.datetime(2019, 1, 1, 0, 5, tzinfo=tzlocal()), 'SampleCount': 3.0, 'Unit': 'None'}"
GOOD = "{'m': {'Label': 'm', 'Datapoints': [%s]}}" % POINT
# Made-up bodies: the points each one must give, null for quarantine.
BODIES = {
    "plain": (GOOD, 1),
    "constants": ("{'m': {'Label': None, 'Partial': True, 'More': False, 'Datapoints': [%s,],},}" % POINT, 1),
    "quoted-names": ("""{"m": {'Label': "it's None, True, datetime.datetime(2019, 1, 1)", 'Datapoints': [%s]}}""" % POINT, 1),
    "no-points": ("{'m': {'Label': 'm', 'Datapoints': None}}", 0),
    "nothing": ("{}", 0),
    "cut": (GOOD[:-1], None),
    "cut-in-point": (GOOD[:70], None),
    "more-text": (GOOD + " x", None),
    "twice": (GOOD + GOOD, None),
    "two-values": (GOOD + ", " + GOOD, None),
    "bracket": (GOOD + "]", None),
    "list": ("[1, 2]", None),
    "blank": (" \n", None),
}


def key(name):
    return f"metrics/shop/output/20190101T010000Z-{name}/output.json"


@pytest.fixture()
def folder(tmp_path):
    for name, (body, _) in BODIES.items():
        file = tmp_path / "in" / key(name)
        file.parent.mkdir(parents=True)
        file.write_text(body)
    return tmp_path


def test_tables_from_a_folder(spark, folder):
    expected = sorted(key(n) for n, (_, points) in BODIES.items() if points), sorted(key(n) for n, (_, points) in BODIES.items() if points is None)

    def stored():
        tables = metrics.store_metric_points(mb.read_metric_batch_files(spark, str(folder / "in")), str(folder / "out"))
        return {name: table.read(spark).orderBy("file_key").collect() for name, table in tables.items()}

    first = stored()
    assert tuple([r.file_key for r in rows] for rows in first.values()) == expected
    assert {(r.ts, r.sample_count, r.unit, r.day) for r in first["points"]} == {(dt.datetime(2019, 1, 1, 0, 5), 3.0, "None", "2019-01-01")}
    labels = {r.file_key: r.label for r in first["points"]}
    assert labels[key("constants")] is None and labels[key("quoted-names")] == "it's None, True, datetime.datetime(2019, 1, 1)"
    assert {tuple(r)[:1] + tuple(r)[2:] for r in stored()["quarantine"]} == {tuple(r)[:1] + tuple(r)[2:] for r in first["quarantine"]}

    # A file delivered again, now whole, changes tables; all others stay.
    (folder / "in" / key("cut")).write_text(GOOD)
    again = stored()
    assert len(again["points"]) == len(first["points"]) + 1 and len(again["quarantine"]) == len(first["quarantine"]) - 1


def test_missing_body_is_quarantined(spark):
    rows = spark.createDataFrame([(key("null"), None, dt.datetime(2019, 1, 1))], "file_key string, body string, written_at timestamp")
    points, quarantine = mb.batch_points(rows)
    assert points.count() == 0 and quarantine.count() == 1


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**40), 2**40) | st.text(st.characters(max_codepoint=0x2FF)),
    lambda v: st.lists(v, max_size=4) | st.dictionaries(st.text("None'\"\\ax", max_size=5), v, max_size=4), max_leaves=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(VALUES, min_size=20, max_size=60))
def test_any_literal_becomes_the_same_json(spark, values):
    texts = [repr(v) for v in values]
    assert [ast.literal_eval(t) for t in texts] == values
    # Strings in the JSON may keep single quotes; a reader that takes them gives plain JSON back.
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    json_text = F.concat(F.lit('{"v": '), literal_to_json(F.col("text")), F.lit("}"))
    found = rows.select("i", F.to_json(F.from_json(json_text, "v variant", options)).alias("out")).orderBy("i").collect()
    assert [json.loads(r.out)["v"] for r in found] == values
