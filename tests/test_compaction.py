"""Daily compaction end to end over Avro fragments the tests write."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landkeep.plans import compaction as C
from landkeep.schemas import USER_RECORD_JSON, SchemaError
from landkeep.sources.avro import avro_format, header_schema, merged_schema, nullable_fields, read_avro, read_avro_inferred, writer_schemas
from landkeep.sinks.files import gather_keys

OLDER = json.dumps(
    {"type": "record", "name": "UserRecord", "namespace": "example.landing", "fields": [
        {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
        {"name": "email", "type": "string"}, {"name": "timestamp", "type": "long"}]}
)
NULLABLE_TIME = json.dumps(
    {"type": "record", "name": "UserRecord", "namespace": "example.landing", "fields": [
        {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
        {"name": "email", "type": "string"}, {"name": "timestamp", "type": ["null", "long"], "default": None},
        {"name": "destination", "type": "string", "default": "default_destination"}]}
)

# Records made up for the tests: repeats, day edges and odd destinations.
ROWS = [
    (1, "user 1", "1@gmail.com", 1546297199999, "a"),
    (2, "user 2", "2@gmail.com", 1546297200000, "a"),
    (2, "user 2", "2@gmail.com", 1546297200000, "a"),
    (3, "user 3", "3@gmail.com", 1546300800000, "007"),
    (4, "user 4", "4@gmail.com", 1553986800000, "7"),
    (5, "user 5", "5@gmail.com", 1554069599999, "a/b"),
    (6, "user 6", "6@gmail.com", -1, "../x"),
    (7, "user 7", "7@gmail.com", 1572217200000, ""),
]
SCHEMA = "id int, name string, email string, timestamp long, destination string"


def _fragments(spark, root, rows=ROWS, schema=SCHEMA, avro_schema=USER_RECORD_JSON, n=4):
    df = spark.createDataFrame(rows, schema).repartition(n)
    df.write.format(avro_format(spark)).option("avroSchema", avro_schema).mode("overwrite").save(root)
    return [f"{root}/{f}" for f in sorted(os.listdir(root)) if f.endswith(".avro")]


def _files(root):
    out = {}
    for folder in sorted(os.listdir(root)):
        if folder.startswith("day="):
            names = [f for f in os.listdir(f"{root}/{folder}") if not f.startswith((".", "_"))]
            out[folder[4:]] = sorted(names)
    return out


def test_one_file_per_day_and_rows_unchanged(spark, work):
    frags = _fragments(spark, f"{work}/in")
    out = f"{work}/out"
    C.compact_daily(spark, frags, out)
    files = _files(out)
    assert all(names == [f"date-{day}.avro"] for day, names in files.items())
    back = C.read_daily(spark, out).collect()
    assert Counter((r.id, r.timestamp, r.destination) for r in back) == Counter((r[0], r[3], r[4]) for r in ROWS)
    assert {r.day for r in back if r.id == 6} == {"19700101"}
    assert json.loads(header_schema(spark, f"{out}/day=20190101"))["name"] == "UserRecord"


def test_rerun_replaces_days_and_never_duplicates(spark, work):
    frags = _fragments(spark, f"{work}/in")
    out = f"{work}/out"
    C.compact_daily(spark, frags, out)
    C.compact_daily(spark, frags, out)
    assert C.read_daily(spark, out).count() == len(ROWS)
    assert all(len(v) == 1 for v in _files(out).values())


def test_output_inside_input_is_refused(spark, work):
    frags = _fragments(spark, f"{work}/in")
    with pytest.raises(ValueError):
        C.compact_daily(spark, f"{work}/in/*.avro", f"{work}/in/out")
    with pytest.raises(ValueError):
        C.compact_daily(spark, frags, work)


def test_empty_input_writes_no_data_file(spark, work):
    frags = _fragments(spark, f"{work}/in", rows=[], n=1)
    C.compact_daily(spark, frags or [f"{work}/in"], f"{work}/out")
    assert not os.path.exists(f"{work}/out") or _files(f"{work}/out") == {}


def test_older_fragments_get_default_destination(spark, work):
    rows = [(r[0], r[1], r[2], r[3]) for r in ROWS[:3]]
    frags = _fragments(spark, f"{work}/in", rows, "id int, name string, email string, timestamp long", OLDER, 1)
    C.compact_daily(spark, frags, f"{work}/out")
    assert {r.destination for r in C.read_daily(spark, f"{work}/out").collect()} == {"default_destination"}


def test_required_field_without_default_fails(spark, work):
    frags = _fragments(spark, f"{work}/in")
    needs = json.loads(USER_RECORD_JSON)
    needs["fields"].append({"name": "region", "type": "string"})
    with pytest.raises(Exception):
        read_avro(spark, frags, json.dumps(needs)).collect()


def test_null_time_goes_to_unknown(spark, work):
    rows = [(1, "user 1", "1@gmail.com", None, "a"), (2, "user 2", "2@gmail.com", 0, "b")]
    frags = _fragments(spark, f"{work}/in", rows, avro_schema=NULLABLE_TIME, n=1)
    C.compact_daily(spark, frags, f"{work}/out", NULLABLE_TIME)
    assert set(_files(f"{work}/out")) == {"unknown", "19700101"}


def test_sharded_days_have_at_most_n_files(spark, work):
    rows = [(i, f"user {i}", f"{i}@gmail.com", 1546300800000 + i, "a") for i in range(200)]
    frags = _fragments(spark, f"{work}/in", rows)
    C.compact_daily(spark, frags, f"{work}/out", shards=4)
    store = C.read_daily(spark, f"{work}/out")
    per_day = C.daily_manifest(store).collect()
    assert all(1 <= r.n_files <= 4 for r in per_day) and sum(r.n_rows for r in per_day) == 200


def test_rerun_with_fewer_records_or_other_shards_leaves_only_new_rows(spark, work):
    rows = [(i, f"user {i}", f"{i}@gmail.com", 1546300800000 + i, "a") for i in range(40)]
    for run, (count, shards) in enumerate([(40, 4), (1, 4), (30, 1), (7, 3)]):
        frags = _fragments(spark, f"{work}/in{run}", rows[:count], n=1)
        C.compact_daily(spark, frags, f"{work}/out", shards=shards)
        assert C.read_daily(spark, f"{work}/out").count() == count


def test_nulls_that_writers_landed(spark, work):
    from landkeep.sources.avro import nullable_fields

    rows = [(1, "user 1", "1@gmail.com", None, "a"), (2, "user 2", "2@gmail.com", 0, None)]
    landed_as = json.dumps(nullable_fields(json.loads(USER_RECORD_JSON)))
    frags = _fragments(spark, f"{work}/in", rows, avro_schema=landed_as, n=1)
    C.compact_daily(spark, frags, f"{work}/out", NULLABLE_TIME)
    got = {(r.day, r.id, r.destination) for r in C.read_daily(spark, f"{work}/out", NULLABLE_TIME).collect()}
    assert got == {("unknown", 1, "a"), ("19700101", 2, "default_destination")}


def test_distinct_keeps_each_record_once(spark, work):
    frags = _fragments(spark, f"{work}/in")
    C.compact_daily(spark, frags, f"{work}/out", distinct=True)
    assert C.read_daily(spark, f"{work}/out").count() == len(set(ROWS))


def test_day_range_touches_only_its_days(spark, work):
    frags = _fragments(spark, f"{work}/in")
    out = f"{work}/out"
    C.compact_daily(spark, frags, out)
    before = {d: os.stat(f"{out}/day={d}/date-{d}.avro").st_mtime_ns for d in _files(out)}
    C.compact_daily(spark, frags, out, from_day="20190330", to_day="20190331")
    after = {d: os.stat(f"{out}/day={d}/date-{d}.avro").st_mtime_ns for d in _files(out)}
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {"20190331"} and C.read_daily(spark, out).count() == len(ROWS)


def test_open_day_range_keeps_far_years_in_order(spark, work):
    rows = [(1, "user 1", "1@gmail.com", 0, "a"), (2, "user 2", "2@gmail.com", 1546300800000000, "a")]
    frags = _fragments(spark, f"{work}/in", rows, n=1)
    C.compact_daily(spark, frags, f"{work}/early", to_day="20190101")
    C.compact_daily(spark, frags, f"{work}/late", from_day="20190101")
    assert [r.id for r in C.read_daily(spark, f"{work}/early").collect()] == [1]
    assert [r.id for r in C.read_daily(spark, f"{work}/late").collect()] == [2]


def test_incremental_compaction_equals_full(spark, work):
    early = _fragments(spark, f"{work}/in1", ROWS[:4], n=2)
    late = _fragments(spark, f"{work}/in2", ROWS[4:], n=2)
    out, index = f"{work}/out", f"{work}/index"
    for fragments in (early, late, late, []):
        C.compact_new_fragments(spark, fragments, index, out)
    got = Counter(tuple(r) for r in C.read_daily(spark, out).select("id", "timestamp").collect())
    assert got == Counter((r[0], r[3]) for r in ROWS)


def test_fragments_of_untouched_days_are_not_read(spark, work):
    untouched = _fragments(spark, f"{work}/in1", ROWS[:1], n=1)
    touched = _fragments(spark, f"{work}/in2", ROWS[3:4], n=1)
    late = _fragments(spark, f"{work}/in 3", ROWS[3:4], n=1)
    out, index = f"{work}/out", f"{work}/index"
    C.compact_new_fragments(spark, untouched + touched, index, out)
    for path in untouched:
        with open(path, "wb") as file:
            file.write(b"not an Avro file")
    C.compact_new_fragments(spark, late, index, out)
    C.compact_day_range(spark, index, out, "20190101", "20190101")
    assert Counter(r.id for r in C.read_daily(spark, out).collect()) == {1: 1, 3: 2}


def test_range_without_records_gives_an_empty_store(spark, work):
    index = f"{work}/index"
    C.index_fragments(spark, _fragments(spark, f"{work}/in"), index)
    C.compact_day_range(spark, index, f"{work}/out", "20300101", "20300131")
    assert C.read_daily(spark, f"{work}/out").count() == 0


def test_savings_count_each_fragment_for_every_day_it_feeds(spark, work):
    rows = [ROWS[0], ROWS[3]]
    fragments = _fragments(spark, f"{work}/in1", rows, n=1) + _fragments(spark, f"{work}/in2", ROWS[3:4], n=1)
    C.compact_daily(spark, fragments, f"{work}/out")
    savings = C.compaction_savings(C.fragment_days(spark, fragments), C.read_daily(spark, f"{work}/out"))
    got = {r.day: (r.n_files_read, r.n_files_written, r.bytes_read) for r in savings.collect()}
    sizes = [os.path.getsize(f) for f in fragments]
    assert got == {"20181231": (1, 1, sizes[0]), "20190101": (2, 1, sum(sizes))}


def test_compaction_plan_has_one_exchange_and_no_python(spark, work, monkeypatch):
    written = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer, path: written.append(writer._df))
    frags = [f"{work}/in/a.avro"]
    monkeypatch.setattr(C, "read_avro", lambda *_: spark.createDataFrame(ROWS, SCHEMA))
    C.compact_daily(spark, frags, f"{work}/out")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert len(written) == 1 and plan.count("Exchange") == 1 and "Python" not in plan


TYPED = json.dumps(
    {"type": "record", "name": "TypedRecord", "namespace": "example.landing", "fields": [
        {"name": "rec_id", "type": "long"},
        {"name": "created_ms", "type": ["null", "long"], "default": None},
        {"name": "created_at", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None},
        {"name": "score", "type": "float"},
        {"name": "amount", "type": {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 4}},
        {"name": "status", "type": {"type": "enum", "name": "Status", "symbols": ["NEW", "OPEN", "HELD", "CLOSED"]}},
        {"name": "checksum", "type": {"type": "fixed", "name": "Md", "size": 16}},
        {"name": "tags", "type": ["null", {"type": "array", "items": "string"}], "default": None},
        {"name": "attrs", "type": {"type": "map", "values": ["null", "string"]}},
        {"name": "origin", "type": ["null", {"type": "record", "name": "Origin", "fields": [
            {"name": "host", "type": ["null", "string"]}, {"name": "port", "type": ["null", "int"]}]}]},
        {"name": "choice", "type": ["long", "string"]}]}
)


def test_rich_types_survive_compaction(spark, work):
    from datetime import datetime, timezone
    from decimal import Decimal

    # Typed rows made up for the test: NaN, nulls, empty lists, both union branches.
    rows = [
        (1, 1546297199999, datetime(2018, 12, 31, 22, 59, 59, 999000, tzinfo=timezone.utc), float("nan"),
         Decimal("-12.3400"), "OPEN", bytes(range(16)), [], {"k": None}, None, (5, None)),
        (2, None, None, 1.5, Decimal("463195.8000"), "HELD", bytes(16), None, {}, ("h", None), (None, "code-7")),
    ]
    schema = (
        "rec_id long, created_ms long, created_at timestamp, score float, amount decimal(18,4), status string, "
        "checksum binary, tags array<string>, attrs map<string,string>, origin struct<host:string,port:int>, "
        "choice struct<member0:long,member1:string>"
    )
    frags = _fragments(spark, f"{work}/in", rows, schema, TYPED, 1)
    C.compact_daily(spark, frags, f"{work}/out", TYPED, "created_ms")
    assert set(_files(f"{work}/out")) == {"20181231", "unknown"}
    back = {r.rec_id: r for r in C.read_daily(spark, f"{work}/out", TYPED).collect()}
    assert back[1].day == "20181231" and back[1].score != back[1].score  # NaN stays NaN
    assert back[1].amount == Decimal("-12.3400") and back[1].checksum == bytes(range(16))
    assert back[1].tags == [] and back[1].attrs == {"k": None} and back[1].choice.member0 == 5
    assert back[2].tags is None and back[2].choice.member1 == "code-7" and back[2].origin.host == "h"
    header = json.loads(header_schema(spark, f"{out_dir(work)}/day=unknown"))
    kinds = {f["name"]: f["type"] for f in header["fields"]}
    assert kinds["status"]["type"] == "enum" and kinds["checksum"]["type"] == "fixed"
    assert kinds["amount"]["logicalType"] == "decimal" and kinds["choice"] == ["long", "string"]


def out_dir(work):
    return f"{work}/out"


def test_path_list_matching_nothing_fails(spark, work):
    from landkeep.sources.avro import read_avro_inferred

    frags = _fragments(spark, f"{work}/in")
    with pytest.raises(Exception):
        read_avro_inferred(spark, [frags, [f"{work}/missing/*.avro"]]).collect()
    with pytest.raises(FileNotFoundError):
        read_avro_inferred(spark, [frags, []])


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=6))
def test_compaction_keeps_rows_however_split(spark, tmp_path_factory, n):
    work = str(tmp_path_factory.mktemp("split"))
    frags = _fragments(spark, f"{work}/in", n=n)
    C.compact_daily(spark, frags, f"{work}/out")
    back = C.read_daily(spark, f"{work}/out").select(*SCHEMA_FIELDS).collect()
    assert Counter(tuple(r) for r in back) == Counter(ROWS)


SCHEMA_FIELDS = ["id", "name", "email", "timestamp", "destination"]


def test_compaction_in_steps_equals_one_full_run(spark, work, monkeypatch):
    fragments = _fragments(spark, f"{work}/in", ROWS * 6, n=12)
    index, asked = f"{work}/index", []
    C.index_fragments(spark, fragments, index)
    read = C.read_avro
    monkeypatch.setattr(C, "read_avro", lambda s, paths, schema: asked.append(len(paths)) or read(s, paths, schema))
    steps = C.compaction_steps(spark.read.parquet(index), 20)
    assert len(steps) > 1 and all(n <= 20 for _, n in steps)
    for limit in (20, 5):  # the second is less than what feeds a single day
        C.compact_in_steps(spark, index, f"{work}/steps-{limit}", max_fragments=limit)
        assert max(asked) <= limit
        asked.clear()
    C.compact_daily(spark, fragments, f"{work}/full")
    full = C.read_daily(spark, f"{work}/full").collect()
    for limit in (20, 5):
        assert Counter(C.read_daily(spark, f"{work}/steps-{limit}").collect()) == Counter(full)
        assert _files(f"{work}/steps-{limit}") == _files(f"{work}/full")


def test_steps_read_each_fragment_once_however_many_days_it_feeds(spark, work, monkeypatch):
    rows = [(i, "n", "e", 1546344000000 + i % 6 * 86_400_000, "d") for i in range(120)]
    fragments = _fragments(spark, f"{work}/in", rows, n=9)
    C.index_fragments(spark, fragments, f"{work}/index")
    asked, read = Counter(), C.read_avro
    monkeypatch.setattr(C, "read_avro", lambda s, paths, schema: asked.update(paths) or read(s, paths, schema))
    C.compact_in_steps(spark, f"{work}/index", f"{work}/out", max_fragments=4)
    assert len(asked) == len(fragments) and set(asked.values()) == {1}
    assert Counter(r.id for r in C.read_daily(spark, f"{work}/out").collect()) == Counter(range(120))
    assert sorted(map(len, _files(f"{work}/out").values())) == [1] * 6


def test_many_paths_reach_spark_at_once(spark, work, monkeypatch):
    fragments = _fragments(spark, f"{work}/in", ROWS, n=2)
    os.rename(fragments[0], odd := f"{work}/in/a b %3A.avro")
    client, sent = type(spark.sparkContext._gateway._gateway_client), []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, command, *a, **b: sent.append(1) or send(self, command, *a, **b))
    assert read_avro(spark, [odd, *fragments[1:]] * 500, USER_RECORD_JSON).count() == 500 * len(ROWS)
    assert len(sent) < 500


def test_files_of_different_schemas_are_read_together(spark, work):
    origin = {"type": "record", "name": "Origin", "fields": [{"name": "host", "type": "string"}]}
    other = json.dumps({"type": "record", "name": "Other", "fields": [{"name": "id", "type": "long"}, {"name": "origin", "type": origin}, {"name": "back", "type": ["null", "Origin"]}]})
    older = _fragments(spark, f"{work}/a", [r[:4] for r in ROWS], "id int, name string, email string, timestamp long", OLDER, 2)
    newer = _fragments(spark, f"{work}/b", ROWS, n=2)
    others = _fragments(spark, f"{work}/c", [(1 << 40, ("h",), None)], "id long, origin struct<host:string>, back struct<host:string>", other, 1)
    one, two = (read_avro_inferred(spark, lists) for lists in ([older + others, newer], [newer[::-1], others, older]))
    assert one.schema == two.schema and {"id", "name", "email", "timestamp", "destination", "origin", "back"} == set(one.columns)
    rows = one.collect()
    assert Counter(rows) == Counter(two.collect()) and len(rows) == 2 * len(ROWS) + 1
    assert sum(r.destination is None for r in rows) == len(ROWS) + 1  # no default where a file lacks the field
    assert [r.origin.host for r in rows if r.id == 1 << 40] == ["h"]
    with pytest.raises(Exception):
        read_avro_inferred(spark, [newer, [f"{work}/nothing/*.avro"]])
    text = json.dumps({"type": "record", "name": "T", "fields": [{"name": "id", "type": "string"}]})
    with pytest.raises(SchemaError, match="id"):
        merged_schema([OLDER, text])


def test_sample_schema_with_null_gives_the_default(spark, work):
    headers = json.dumps(nullable_fields(json.loads(USER_RECORD_JSON)))
    fragments = _fragments(spark, f"{work}/in", [(*ROWS[0][:4], None)], avro_schema=headers)
    sample = header_schema(spark, fragments[0])
    assert [r.destination for r in read_avro(spark, fragments, sample).collect()] == ["default_destination"]


def test_small_files_are_written_by_many_tasks(spark):
    keyed = gather_keys(spark.range(200).select((F.col("id") % 40).alias("key")), "key")
    placed = keyed.select("key", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(placed) == 40 and len({row["task"] for row in placed}) > 1


def test_schemas_of_many_files_are_found_by_few_tasks(spark, work):
    spark.range(4000).repartition(40).write.format(avro_format(spark)).save(f"{work}/many")
    paths = [f"{work}/many/{name}" for name in os.listdir(f"{work}/many") if name.endswith(".avro")]
    spark.sparkContext.setJobGroup("find-schemas", "schemas of many files")
    try:
        assert len(paths) == 40 and len(writer_schemas(spark, paths)) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("find-schemas")]
    assert 1 <= max(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds) <= 8
