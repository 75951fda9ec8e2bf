"""Streaming jobs: a stop and restart from the checkpoint equals one batch pass."""

from __future__ import annotations

import json
import os
import shutil
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from landkeep.operators.records import messages_to_records
from landkeep.schemas import USER_RECORD_JSON
from landkeep.sinks.files import read_routed
from landkeep.streaming import jobs as J
from landkeep.streaming import sources as S

T0 = datetime(2019, 1, 14, 9, 0, 0, tzinfo=timezone.utc)


def _messages(spark, rows):
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def _delivery(mid, payload, pub_ms, delivered_ms, attempt=1):
    return (
        mid, payload, T0 + timedelta(milliseconds=pub_ms), T0 + timedelta(milliseconds=delivered_ms),
        attempt, [{"key": "producer", "value": "p"}],
    )


# Deliveries made up for the tests: redeliveries, a late one, bad payloads.
WAVE1 = [
    _delivery("1", "7", 0, 50), _delivery("2", "007", 999, 1100), _delivery("3", " 7", 1000, 1200),
    _delivery("4", "+7", 1500, 1600), _delivery("5", None, 2000, 2100),
]
WAVE2 = [
    _delivery("1", "7", 0, 90_000, 2), _delivery("6", "-3", 9999, 10_100),
    _delivery("7", "2147483648", 10_000, 10_050), _delivery("8", "12", 500, 4_000_000),
]


def _run(spark, work, start, rows_by_wave):
    inbox, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    for rows in rows_by_wave:
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
        J.run_until_drained(start(S.message_stream(spark, inbox), out, ckpt))
    return out


def test_messages_to_avro_restart_equals_batch(spark, work):
    out = _run(spark, work, J.messages_to_avro, [WAVE1, WAVE2])
    back = J.read_message_windows(spark, out)
    got = Counter((r.destination, r.window_start_ms, r.id, r.name) for r in back.collect())
    batch = messages_to_records(_messages(spark, WAVE1 + WAVE2), keep=("publish_time",))
    want = Counter(
        (r.destination, r.w, r.id, r.name)
        for r in batch.select("*", (F.unix_millis("publish_time") - F.unix_millis("publish_time") % 1000).alias("w")).collect()
    )
    assert got == want
    assert {k[0] for k in got} == {"7", "007", "+7", "-3", "12"}


def test_one_window_is_read_from_its_own_files(spark, work):
    waves = [[_delivery(str(i), str(i), 700 * i, 0) for i in range(40)], [_delivery("90", "90", 1_400, 0), _delivery("91", "91", 5_000_000, 0)]]
    for rows in [*waves, []]:
        out = _run(spark, work, J.messages_to_avro, [rows])
        J.run_until_drained(J.index_windows(spark, out, f"{work}/index", f"{work}/index-ckpt"))
    landed = J.read_message_windows(spark, out)
    files = landed.select("window_start_ms", "id", F.col("_metadata.file_path").alias("file")).collect()
    start = int(T0.timestamp() * 1000)
    for window in (start + 1000, start + 7000, start + 5_000_000):
        found = J.read_one_window(spark, f"{work}/index", window)
        own = [r for r in files if r.window_start_ms == window]
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in own)
        assert {f.split("/")[-1] for f in found.inputFiles()} == {r.file.split("/")[-1] for r in own}
        assert len(found.inputFiles()) < len(landed.inputFiles())
    assert J.read_one_window(spark, f"{work}/index", 5).count() == 0


def test_a_replayed_batch_of_windows_leaves_one_file_each(spark, work):
    ticks = [(v, T0 + timedelta(milliseconds=250 * v)) for v in range(20)]
    spark.createDataFrame(ticks, S.COUNTER_SCHEMA).coalesce(1).write.parquet(f"{work}/in")
    for checkpoint in ("first", "lost"):  # without its checkpoint the stream starts over
        J.run_until_drained(J.generate_to_avro(S.counter_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/{checkpoint}"))
    rows = J.read_generated_windows(spark, f"{work}/out").select("*", F.col("_metadata.file_name").alias("file")).collect()
    assert sorted(r.id for r in rows) == list(range(20))
    start = int(T0.timestamp() * 1000)
    assert all(r.window_start_ms == start + r.id // 4 * 1000 and r.dest == r.destination == str(r.id % 5) for r in rows)
    assert {r.file for r in rows if r.id < 4} == {"20190114T090000.000Z-20190114T090001.000Z.avro"}
    assert not [name for name in os.listdir(f"{work}/out") if name.startswith("_")]


def test_every_delivery_lands_or_is_set_aside(spark, work):
    landed = _run(spark, f"{work}/a", J.messages_to_parquet, [WAVE1, WAVE2])
    aside = _run(spark, f"{work}/b", J.set_aside_messages, [WAVE1, WAVE2])
    rejected = spark.read.parquet(aside)
    assert spark.read.parquet(landed).count() + rejected.count() == len(WAVE1 + WAVE2)
    assert rejected.count() and rejected.where("reason is null").count() == 0


def test_intake_keeps_running_and_accounts_for_every_delivery(spark, work):
    trigger = {"processingTime": "100 milliseconds"}
    waves = [WAVE1, WAVE2, WAVE1]
    for restart in (False, True):
        messages = S.message_stream(spark, f"{work}/in") if restart else None
        for rows in waves if not restart else [WAVE2]:
            _messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
            if messages is None:
                messages = S.message_stream(spark, f"{work}/in")
            if not spark.streams.active:
                landing = J.land_messages(messages, f"{work}/landed", f"{work}/c1", trigger)
                setting_aside = J.set_aside_by_hour(messages, f"{work}/aside", f"{work}/c2", trigger)
            for query in (landing, setting_aside):
                query.processAllAvailable()
                assert query.isActive
        landing.stop()
        setting_aside.stop()
    aside = spark.read.parquet(f"{work}/aside")
    got = J.intake_per_hour(read_routed(spark, f"{work}/landed", "avro", USER_RECORD_JSON), aside).collect()
    assert [(r.hour_start_ms, r.n_landed, r.n_set_aside) for r in got] == [(int(T0.timestamp() * 1000), 12, 6)]
    assert {r.reason for r in aside.collect()} == {"null", "not_integer", "out_of_range"}


def test_strict_intake_fails_on_a_bad_payload(spark, work):
    _messages(spark, WAVE1).coalesce(1).write.parquet(f"{work}/in")
    query = J.land_messages(S.message_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ckpt", strict=True)
    with pytest.raises(Exception, match="invalid payload"):
        J.run_until_drained(query)


def test_replay_lands_listed_records_once(spark, work):
    # Payloads made up for the test.
    payloads = ["7,acct 7,7_contact,src-b", "+7,,,", "7,a,b", "7,a,b,c,d", " 7,a,b,c", "x", None]
    rows = [_delivery(str(i), p, 0, 0) for i, p in enumerate(payloads)]
    aside = _run(spark, work, J.set_aside_messages, [rows])
    for _ in range(2):
        waiting = S.message_stream(spark, aside)
        J.run_until_drained(J.replay_set_aside(waiting, f"{work}/landed", f"{work}/c1"))
        J.run_until_drained(J.keep_set_aside(waiting, f"{work}/rest", f"{work}/c2"))
    landed = read_routed(spark, f"{work}/landed", "avro", J.REPLAYED_RECORD_JSON).drop("timestamp")
    assert sorted(tuple(r) for r in landed.collect()) == [
        ("0", 7, "acct 7", "7_contact", "src-b"), ("1", 7, "", "", "")
    ]
    assert {r.message_id for r in spark.read.parquet(f"{work}/rest").collect()} == {"2", "3", "4", "5", "6"}


def test_a_timeout_is_an_error():
    class Running:
        name = "slow"

        def awaitTermination(self, timeout=None):
            return False

    with pytest.raises(TimeoutError):
        J.run_until_drained(Running(), 1)


def test_dedup_stream_emits_each_message_once(spark, work):
    out = _run(spark, work, J.dedup_messages_stream, [WAVE1, WAVE2])
    ids = [r.message_id for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == sorted({r[0] for r in WAVE1 + WAVE2})


def test_replaying_a_finished_stream_adds_nothing(spark, work):
    out = _run(spark, work, J.message_scan_stream, [WAVE1, WAVE2, []])
    assert spark.read.parquet(out).count() == len(WAVE1) + len(WAVE2)


def test_tick_rate_partials_merge_to_batch(spark, work):
    inbox, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    ticks = [(v, T0 + timedelta(milliseconds=250 * v)) for v in range(20)]
    # Blocks arrive out of order: later ticks first.
    for block in (ticks[10:], ticks[:10]):
        spark.createDataFrame(block, S.COUNTER_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        J.run_until_drained(J.tick_rate(S.counter_stream(spark, inbox), out, ckpt))
    rows = J.merge_tick_rate(J.read_running_total(spark, out)).orderBy("window_start_ms").collect()
    assert [(r.n_ticks, r.min_value, r.max_value) for r in rows] == [(4, 4 * i, 4 * i + 3) for i in range(5)]


def test_running_total_is_folded_and_stays_small(spark, work):
    for value in range(9):
        ticks = spark.createDataFrame([(value, T0), (value, T0 + timedelta(seconds=value))], S.COUNTER_SCHEMA)
        ticks.coalesce(1).write.mode("append").parquet(f"{work}/in")
        counter = S.counter_stream(spark, f"{work}/in")
        J.run_until_drained(J.tick_rate(counter, f"{work}/out", f"{work}/ckpt", fold_every=2))
        total = J.merge_tick_rate(J.read_running_total(spark, f"{work}/out")).orderBy("window_start_ms").collect()
        assert [r.n_ticks for r in total] == [value + 2] + [1] * value
        assert (total[0].min_value, total[0].max_value) == (0, value)
    assert len([name for name in os.listdir(f"{work}/out") if name.startswith("part=")]) == 4


def test_word_count_stream_equals_batch(spark, work):
    inbox, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    for lines in (["a b c d e"], ["a b a b", "It's it's"]):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(inbox)
        J.run_until_drained(J.word_count_stream(S.text_stream(spark, inbox), out, ckpt))
    got = {r.word: r.n for r in J.merge_word_counts(J.read_running_total(spark, out)).collect()}
    assert got == {"a": 3, "b": 3, "c": 1, "d": 1, "e": 1, "It's": 1, "it's": 1}


def test_watermarked_counts_drop_only_late_windows(spark, work):
    out = _run(spark, work, J.windowed_counts_watermarked, [WAVE1, WAVE2])
    rows = spark.read.parquet(out).collect()
    start = int(T0.timestamp() * 1000)
    # Six valid deliveries; those of the first ten seconds are closed once later ones have moved the watermark on.
    later = [_delivery(str(i), "5", 200_000 + i, 200_100) for i in range(3)]
    closed = _run(spark, f"{work}/closed", J.windowed_counts_watermarked, [WAVE1 + WAVE2, later, [_delivery("1", "7", 0, 300_000)]])
    got = [(r.window_start_ms, r.window_end_ms, r.n_records) for r in spark.read.parquet(closed).collect()]
    assert got == [(start, start + 10_000, 6)]
    assert {r.window_start_ms for r in rows} <= {start}


def test_live_counter_restarts_without_gaps_or_repeats(spark, work):
    import time

    out, ckpt = f"{work}/out", f"{work}/ckpt"
    for _ in range(2):
        counter = S.rate_counter(spark, rows_per_batch=7, start_ms=1547456400000)
        query = (
            counter.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(processingTime="200 milliseconds").start()
        )
        deadline = time.time() + 60
        while time.time() < deadline and len(query.recentProgress) < 3:
            time.sleep(0.2)
        query.stop()
    values = sorted(r.value for r in spark.read.parquet(out).collect())
    assert values == list(range(len(values))) and len(values) >= 14


def test_a_valid_payload_too_long_for_a_folder_name_lands(spark, work):
    long_seven = "7".rjust(301, "0")
    out = _run(spark, work, J.messages_to_avro, [[_delivery("1", long_seven, 0, 50), _delivery("2", "007", 0, 50)]])
    rows = read_routed(spark, out, "avro", USER_RECORD_JSON).collect()
    assert {(r.id, r.destination) for r in rows} == {(7, long_seven), (7, "007")}
