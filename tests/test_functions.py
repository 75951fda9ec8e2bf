"""Column functions against worked examples, including awkward inputs."""

from __future__ import annotations

from zoneinfo import ZoneInfo
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landkeep.functions import columns as LF
from landkeep.operators.records import counter_to_records, messages_to_records


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strict_int_parse_and_reasons(spark):
    cases = [
        ("7", 7, None), ("007", 7, None), ("+7", 7, None), ("-3", -3, None),
        ("2147483647", 2147483647, None), ("-2147483648", -2147483648, None),
        ("2147483648", None, "out_of_range"), ("9" * 3000, None, "out_of_range"),
        ("", None, "not_integer"), (" 7", None, "not_integer"), ("7\n", None, "not_integer"),
        ("1.0", None, "not_integer"), ("+", None, "not_integer"), ("٧", None, "not_integer"),
        ("1,user1,user1_email,test_file", None, "not_integer"), ("7\t", None, "not_integer"),
        (None, None, "null"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "p string")
    got = df.select(LF.strict_int32("p").alias("id"), LF.payload_rejection("p").alias("r")).collect()
    assert [(r.id, r.r) for r in got] == [(c[1], c[2]) for c in cases]


def test_wrap_to_int32(spark):
    vals = [0, 5, 2147483647, 2147483648, 4294967301, 6442450943]
    got = _one(spark, [(v,) for v in vals], "v long", LF.wrap_to_int32("v"))
    assert got == [((v + 2**31) % 2**32) - 2**31 for v in vals]


def test_counter_records_match_worked_examples(spark):
    df = spark.createDataFrame([(v,) for v in range(6)], "value long")
    rows = counter_to_records(df, keep=("value",)).orderBy("value").collect()
    assert [(r.id, r.destination, r.timestamp) for r in rows] == [
        (0, "0", 1547593200000), (1, "1", 1546988400000), (2, "2", 1547593200000),
        (3, "3", 1546815600000), (4, "4", 1546902000000), (5, "0", 1546988400000),
    ]
    assert rows[0].name == "user 0" and rows[0].email == "0@gmail.com"


def test_message_records_keep_raw_text(spark):
    df = spark.createDataFrame([("007",), ("+7",), (" 7",), (None,)], "payload string")
    rows = messages_to_records(df).collect()
    assert [(r.id, r.name, r.destination) for r in rows] == [(7, "user 007", "007"), (7, "user +7", "+7")]


BOUNDARIES = [
    (1546297199999, "20181231"), (1546297200000, "20190101"), (1546300800000, "20190101"),
    (1553986800000, "20190331"), (1554069599999, "20190331"), (1554069600000, "20190401"),
    (1572127200000, "20191027"), (1572217199999, "20191027"), (1572217200000, "20191028"),
    (-1, "19700101"), (None, "unknown"),
]


def test_local_day_key_boundaries(spark):
    got = _one(spark, [(b[0],) for b in BOUNDARIES], "ms long", LF.day_key_or_unknown("ms"))
    assert got == [b[1] for b in BOUNDARIES]


def test_day_key_far_future_keeps_plus(spark):
    got = _one(spark, [(1500000000000000,)], "ms long", LF.local_day_key("ms"))
    assert got[0].startswith("+") and len(got[0]) == 10


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=-(10**12), max_value=4 * 10**12))
def test_day_key_agrees_with_zoneinfo(spark, ms):
    expect = datetime.fromtimestamp(ms / 1000, timezone.utc).astimezone(ZoneInfo("Europe/Rome"))
    got = _one(spark, [(ms,)], "ms long", LF.local_day_key("ms"))[0]
    assert got == expect.strftime("%Y%m%d")


def test_window_starts(spark):
    base = 1546300800000
    offsets = [0, 999, 1000, 9999, 10000]
    rows = [(base + o,) for o in offsets]
    ten = _one(spark, rows, "ms long", LF.window_start_ms("ms", 10000))
    one = _one(spark, rows, "ms long", LF.window_start_ms("ms", 1000))
    assert [t - base for t in ten] == [0, 0, 0, 0, 10000]
    assert [t - base for t in one] == [0, 0, 1000, 9000, 10000]


def test_trim_ascii_controls(spark):
    got = _one(spark, [("\x00\x0b a b \x1f\r",), (" x ",)], "t string", LF.trim_ascii_controls("t"))
    assert got == ["a b", " x "]


def test_epoch_ms_floors_before_epoch(spark):
    df = spark.createDataFrame([(datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=timezone.utc),)], "t timestamp")
    assert df.select(LF.epoch_ms("t")).first()[0] == -1


def test_plan_has_no_python_for_column_functions(spark):
    df = spark.createDataFrame([("7", 1)], "p string, ms long").select(
        LF.strict_int32("p"), LF.day_key_or_unknown("ms"), LF.seeded_day(F.col("p"))
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_conform_sets_aside_rows_missing_required_fields(spark):
    from landkeep.operators.records import conform_user_records

    # Landed rows made up for the test: one per missing required field.
    rows = [
        ("f", 0, 1, "user 1", "1@x", 5, None), ("f", 1, None, "user 2", "2@x", 5, "a"),
        ("f", 2, 3, None, "3@x", 5, "a"), ("f", 3, 4, "user 4", None, 5, "a"),
        ("f", 4, 5, "user 5", "5@x", None, "a"), ("f", 5, 6, "user 6", "6@x", 5, " "),
    ]
    df = spark.createDataFrame(rows, "fragment string, pos long, id int, name string, email string, timestamp long, destination string")
    ok, aside = conform_user_records(df, keep=("fragment", "pos"))
    assert [(r.pos, r.destination) for r in ok.orderBy("pos").collect()] == [(0, "default_destination"), (5, " ")]
    assert sorted(r.pos for r in aside.collect()) == [1, 2, 3, 4]
    assert ok.columns == ["fragment", "pos", "id", "name", "email", "timestamp", "destination"]


@pytest.mark.parametrize("zone", ["Pacific/Apia", "America/New_York", "UTC"])
def test_day_and_window_keys_ignore_the_session_zone(spark, zone):
    from landkeep.functions.columns import compact_iso_instant, day_key_or_unknown, utc_day_key

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Noon on a day that Apia skipped; a time that New York's clocks skipped; nanoseconds taken as milliseconds.
        times = spark.createDataFrame([(1325246400000,), (1552185000250,), (1546300800000000000,)], "ms long")
        instant = compact_iso_instant(F.timestamp_millis(F.when(F.col("ms") < 10**15, F.col("ms"))))
        rows = times.select(utc_day_key("ms"), day_key_or_unknown("ms"), instant).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [
        ("20111230", "20111230", "20111230T120000.000Z"),
        ("20190310", "20190310", "20190310T023000.250Z"),
        (None, "unknown", None),
    ]
