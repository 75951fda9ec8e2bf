"""Table jobs against the DuckDB SQL stating their results, on the small and the odd tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from landkeep.plans import reports, schema_audit, wordcount

CASES = {
    "parse_payloads": (reports.parse_payloads_job, reports.PARSE_PAYLOADS_SQL),
    "quarantine_summary": (reports.quarantine_summary_job, reports.QUARANTINE_SUMMARY_SQL),
    "messages_to_records": (reports.messages_to_records_job, reports.MESSAGES_TO_RECORDS_SQL),
    "counter_to_records": (reports.counter_to_records_job, reports.COUNTER_TO_RECORDS_SQL),
    "conform_user_records": (reports.conform_user_records_job, reports.CONFORM_USER_RECORDS_SQL),
    "utc_vs_local_day": (reports.utc_vs_local_day_job, reports.UTC_VS_LOCAL_DAY_SQL),
    "daily_counts_by_destination": (reports.daily_counts_by_destination_job, reports.DAILY_COUNTS_BY_DESTINATION_SQL),
    "days_to_compact": (reports.days_to_compact_job, reports.DAYS_TO_COMPACT_SQL),
    "duplicate_records": (reports.duplicate_records_job, reports.DUPLICATE_RECORDS_SQL),
    "fragment_size_profile": (reports.fragment_size_profile_job, reports.FRAGMENT_SIZE_PROFILE_SQL),
    "orphan_fragment_report": (reports.orphan_fragment_report_job, reports.ORPHAN_FRAGMENT_REPORT_SQL),
    "redelivery_report": (reports.redelivery_report_job, reports.REDELIVERY_REPORT_SQL),
    "dedup_messages": (reports.dedup_messages_job, reports.DEDUP_MESSAGES_SQL),
    "late_deliveries_per_window": (reports.late_deliveries_per_window_job, reports.LATE_DELIVERIES_PER_WINDOW_SQL),
    "typed_duplicate_records": (reports.typed_duplicate_records_job, reports.TYPED_DUPLICATE_RECORDS_SQL),
    "missing_tick_ranges": (reports.missing_tick_ranges_job, reports.MISSING_TICK_RANGES_SQL),
    "word_count_documents": (wordcount.word_count_documents_job, wordcount.WORD_COUNT_DOCUMENTS_SQL),
    "top_words": (wordcount.top_words_job, wordcount.TOP_WORDS_SQL),
    "frequent_words_approx": (wordcount.frequent_words_job, wordcount.FREQUENT_WORDS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, want = _duck(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in want)


def test_approx_distinct_within_five_percent(spark, tables_dir):
    approx = {r.day: r.distinct_ids for r in reports.approx_distinct_ids_per_day_job(spark, tables_dir).collect()}
    from landkeep.functions.columns import day_key_or_unknown
    from landkeep.sources.landing import committed_records, read_table

    recs = committed_records(read_table(spark, tables_dir, "landed_records"), read_table(spark, tables_dir, "fragment_files"))
    exact = {r.day: r.n for r in recs.groupBy(day_key_or_unknown("timestamp").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= max(0.05 * exact[d], 1) for d in exact)


def test_latency_quantiles_ranks(spark, tables_dir):
    got = reports.publish_latency_quantiles_job(spark, tables_dir).collect()
    msgs = spark.read.parquet(f"{tables_dir}/messages.parquet")
    delays = msgs.select(
        F.unix_micros("publish_time").alias("us"),
        ((F.unix_micros("delivered_at") - F.unix_micros("publish_time")) / 1000.0).alias("delay"),
    ).collect()
    by_day: dict = {}
    for r in delays:
        day = datetime.fromtimestamp(r.us / 1e6, timezone.utc).date()
        by_day.setdefault(day, []).append(r.delay)
    assert sum(r.n_deliveries for r in got) == len(delays)
    for row in got:
        values = sorted(by_day[row.publish_date])
        n = len(values)
        assert row.n_deliveries == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.005 * n - 1 <= q * n <= hi + 0.005 * n + 1


def test_reader_schema_table_statuses(spark, data_root):
    df = schema_audit.reader_schema_validation_job(spark, os.path.join(data_root, "sf0.001"))
    got = {r.schema_id: r.status for r in df.collect()}
    assert got[7] == "recursive" and got[8] == "malformed"
    assert all(s == "ok" for k, s in got.items() if k not in (7, 8))


def test_landing_lag_quantiles_are_ordered(spark, tables_dir):
    rows = reports.landing_lag_per_writer_job(spark, tables_dir).collect()
    assert rows and all(r.p50_ms <= r.p90_ms <= r.p99_ms <= r.max_lag_ms for r in rows)
    listing = spark.read.parquet(f"{tables_dir}/fragment_files.parquet")
    assert sum(r.n_files for r in rows) == listing.filter(F.col("window_start").isNotNull()).count()


def test_missing_ranges_join_across_blocks(spark):
    ticks = spark.range(-7, 20).selectExpr("id AS value", "timestamp_millis(id) AS tick_time").where("value != 15")
    landed = spark.createDataFrame([("user -5",), ("user 9",), ("user 9",), ("user 010",)], "name string")
    got = reports.missing_tick_ranges(ticks, landed, block=4).collect()
    assert sorted(tuple(r) for r in got) == [
        (-7, -6, 2, -7, -6), (-4, 8, 13, -4, 8), (10, 14, 5, 10, 14), (16, 19, 4, 16, 19)
    ]
