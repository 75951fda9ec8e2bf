"""Daily compaction of small Avro fragments.

Streaming writers land many small Avro files.  Compaction reads a set of
committed fragments under one reader schema, keys every record by the local
calendar day of its time field, and writes one file per day named
``date-<yyyyMMdd>.avro`` in a ``day=<yyyyMMdd>`` folder.  Records pass
through unchanged: no sort, no dedup unless asked for, the reader schema in
every file header.

Plan: Avro scan -> project the day key -> one exchange on the day (and shard)
-> partitioned write.  Each day is written by exactly one task, or by at
most ``shards`` tasks when a day is too large for one file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from landkeep.functions.columns import DEFAULT_ZONE, UNKNOWN_KEY, day_key_or_unknown, epoch_ms
from landkeep.operators.routing import folder_key
from landkeep.schemas import USER_RECORD_JSON, top_level_fields
from landkeep.sinks.files import (
    assert_disjoint,
    hadoop_path,
    publish_file_names,
    read_routed,
    write_routed,
)
from landkeep.sinks.small_files import write_key_files
from landkeep.sources.avro import no_records, read_avro

DAY_COLUMN = "day"
DAY_FILE_PREFIX = "date-"
DAY_FILE_SUFFIX = ".avro"


def time_field_ms(df: DataFrame, time_field: str) -> Column:
    """Epoch ms of the record's time field, a long or a ``timestamp-millis``.

    A missing field is an error, not a silent null.
    """
    if time_field not in df.columns:
        raise ValueError(f"time field {time_field!r} is not a top-level field")
    dtype = df.schema[time_field].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return epoch_ms(F.col(time_field).cast("timestamp"))
    return F.col(time_field).cast("long")


def with_day(
    df: DataFrame, time_field: str = "timestamp", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Add the local ``day`` key of the time field; null times give ``unknown``."""
    if DAY_COLUMN in df.columns:
        raise ValueError(f"records already have a field named {DAY_COLUMN!r}")
    return df.withColumn(DAY_COLUMN, day_key_or_unknown(time_field_ms(df, time_field), zone))


def record_shard(df: DataFrame, fields: Sequence[str], shards: int) -> Column:
    """Shard of a record from a hash of all its fields, so re-runs agree."""
    return F.pmod(F.xxhash64(record_text(fields)), F.lit(shards))


def record_text(fields: Sequence[str]) -> Column:
    """All fields as one text; unlike the record itself it can be hashed and grouped if it holds maps."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def day_file_name(values: dict[str, str]) -> str:
    """Public name of a daily file: ``date-<day>.avro``."""
    return f"{DAY_FILE_PREFIX}{values[DAY_COLUMN]}{DAY_FILE_SUFFIX}"


def write_days(
    keyed: DataFrame,
    output: str,
    schema_json: str,
    shards: int = 1,
    extra_keys: Sequence[str] = (),
    publish: bool = True,
    observation: Observation | None = None,
) -> None:
    """Write records keyed by ``day`` (and ``extra_keys``) as daily Avro files.

    With ``shards`` > 1 each day folder gets up to that many files, the shard
    chosen by a hash of the whole record.  Whole day folders are replaced, so
    a re-run leaves nothing behind whatever its shard count, and only those
    present in ``keyed``.  With ``publish`` the written files then get their
    public ``date-<day>.avro`` names, numbered if a day has several.
    """
    keys = [*extra_keys, DAY_COLUMN]
    fields = [c for c in keyed.columns if c not in keys]
    shard = record_shard(keyed, fields, shards) if shards > 1 else None
    write_routed(keyed, output, keys, "avro", schema_json, shard, observation=observation)
    if publish:
        publish_file_names(keyed.sparkSession, output, keys, day_file_name)


def _day_order(day: Column) -> Column:
    # Years above 9999 start with a plus, which would sort before all digits.
    return F.translate(day, "+", "~")


def _in_range(from_day: str | None, to_day: str | None) -> Column:
    day = F.col(DAY_COLUMN)
    found = day != F.lit(UNKNOWN_KEY)
    if from_day is not None:
        found &= _day_order(day) >= _day_order(F.lit(from_day))
    if to_day is not None:
        found &= _day_order(day) <= _day_order(F.lit(to_day))
    return found


def compact_daily(
    spark: SparkSession,
    fragments: str | Sequence[str],
    output: str,
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
    shards: int = 1,
    distinct: bool = False,
    from_day: str | None = None,
    to_day: str | None = None,
) -> None:
    """Merge Avro fragments into one file per local day of ``time_field``.

    ``fragments`` are the committed fragment files (or folders or globs).
    The reader schema is checked before anything is read, and the output
    may not overlap the input.  ``distinct`` keeps each distinct record once
    per day.  ``from_day``/``to_day`` (inclusive day keys) restrict the
    rewrite to a range of days, for backfills; other day files stay as
    they are.  Empty input writes no data file.
    """
    fields = top_level_fields(schema_json)
    assert_disjoint(fragments, output)
    # Folder keys of a partitioned input (a stream's output) are not fields.
    records = read_avro(spark, fragments, schema_json).select(*fields)
    keyed = with_day(records, time_field, zone)
    if from_day is not None or to_day is not None:
        keyed = keyed.filter(_in_range(from_day, to_day))
    if distinct:
        keyed = keyed.withColumn("__record", record_text(fields)).dropDuplicates([DAY_COLUMN, "__record"]).drop("__record")
    write_days(keyed, output, schema_json, shards)


def read_daily(spark: SparkSession, output: str, schema_json: str = USER_RECORD_JSON) -> DataFrame:
    """Read a daily store back: its records with their ``day`` folder key."""
    return read_routed(spark, output, "avro", schema_json, keys=(DAY_COLUMN,))


def daily_manifest(store: DataFrame, keys: Sequence[str] = (DAY_COLUMN,)) -> DataFrame:
    """One row per day (or key) of a store: file name, rows and files."""
    return (
        store.withColumn("__file", F.col("_metadata.file_path"))
        .withColumn("__name", F.col("_metadata.file_name"))
        .groupBy(*keys)
        .agg(
            F.min("__name").alias("file_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("__file").cast("int").alias("n_files"),
        )
    )


def fragment_days(
    spark: SparkSession,
    fragments: str | Sequence[str],
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Which days each fragment feeds: one row per fragment and day, with the fragment's size in bytes.

    Only the time field is read.
    """
    records = with_day(read_avro(spark, fragments, schema_json), time_field, zone)
    return records.select(
        F.col("_metadata.file_path").alias("fragment"), F.col("_metadata.file_size").alias("n_bytes"), DAY_COLUMN
    ).distinct()


def index_fragments(
    spark: SparkSession,
    fragments: str | Sequence[str],
    index: str,
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Add fragments to the index folder that says which days each one feeds; return their rows.

    Later runs find the fragments of a day there and read no others.  A
    fragment indexed twice, as after a restart, does no harm.
    """
    part = f"{index.rstrip('/')}/run={uuid.uuid4().hex}"
    fragment_days(spark, fragments, schema_json, time_field, zone).write.parquet(part)
    return spark.read.parquet(part)


def indexed_records(spark: SparkSession, entries: DataFrame, output: str, schema_json: str) -> DataFrame:
    """All records of the fragments in some rows of the index."""
    # The scan takes paths as a list; it holds only the fragments of the days to write.
    # File metadata gives paths in URI form, with escapes.
    paths = sorted(unquote(r.fragment) for r in entries.select("fragment").distinct().collect())
    if not paths:
        return no_records(spark, schema_json)
    assert_disjoint(paths, output)
    return read_avro(spark, paths, schema_json).select(*top_level_fields(schema_json))


def compact_day_range(
    spark: SparkSession,
    index: str,
    output: str,
    from_day: str,
    to_day: str,
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
) -> None:
    """Backfill: rewrite the days from ``from_day`` to ``to_day`` from the indexed fragments that feed them."""
    wanted = _in_range(from_day, to_day)
    records = indexed_records(spark, spark.read.parquet(index).where(wanted), output, schema_json)
    write_days(with_day(records, time_field, zone).where(wanted), output, schema_json)


def compact_new_fragments(
    spark: SparkSession,
    new_fragments: Sequence[str],
    index: str,
    output: str,
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
) -> None:
    """Incremental compaction: rewrite only the days that new fragments touch.

    The new fragments join the ``index`` of those compacted before.  Each
    touched day is rebuilt from all of its fragments, old and new, so the
    store ends equal to one full compaction; other fragments are not read and
    other day files are left as they are.  With no new fragments nothing is
    written.  A run that was stopped is repeated with the same fragments.
    """
    if not new_fragments:
        return
    touched = index_fragments(spark, new_fragments, index, schema_json, time_field, zone).select(DAY_COLUMN).distinct()
    entries = spark.read.parquet(index).join(touched, DAY_COLUMN, "left_semi")
    keyed = with_day(indexed_records(spark, entries, output, schema_json), time_field, zone)
    write_days(keyed.join(touched, DAY_COLUMN, "left_semi"), output, schema_json)


# Fragments that one step of a bounded compaction reads, at most.
MAX_FRAGMENTS = 10_000


def compaction_steps(entries: DataFrame, max_fragments: int = MAX_FRAGMENTS, key: str = DAY_COLUMN) -> list[tuple[list[str], int]]:
    """Days to compact together, as (days, number of fragments), none over the limit if it has several days.

    ``entries`` are rows of a fragment index; another ``key`` than the day
    groups them by that.  Only a count per key comes to the driver.
    """
    counts = entries.groupBy(key).agg(F.count_distinct("fragment").alias("n")).orderBy(key).collect()
    steps: list[tuple[list[str], int]] = []
    for row in counts:
        if steps and steps[-1][1] + row.n <= max_fragments:
            steps[-1] = ([*steps[-1][0], row[key]], steps[-1][1] + row.n)
        else:
            steps.append(([row[key]], row.n))
    return steps


# Groups of fragments, by a hash, from which a batch is put together; more of them fill it better.
GROUPS_PER_BATCH = 16


def _grouped_fragments(entries: DataFrame, max_fragments: int) -> DataFrame:
    """The different fragments of an index in groups, none over the limit."""
    fragments = entries.select("fragment").distinct()
    n_groups = GROUPS_PER_BATCH * -(-fragments.count() // max_fragments) or 1
    dealt = fragments.withColumn("dealt", F.pmod(F.xxhash64("fragment"), F.lit(n_groups)))
    number = F.row_number().over(Window.partitionBy("dealt").orderBy("fragment")) - 1
    return dealt.select("fragment", F.concat_ws("-", "dealt", F.floor(number / max_fragments)).alias("group"))


def compact_in_steps(
    spark: SparkSession,
    index: str,
    output: str,
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
    max_fragments: int = MAX_FRAGMENTS,
) -> None:
    """Full compaction of all indexed fragments, never reading more than ``max_fragments`` at once.

    Each fragment is read once, however many days it feeds.  More fragments
    than the limit are first merged in batches, which leave one part for each
    of their days; the days are then compacted from their parts.  The store
    equals that of one full compaction, and a run that was stopped can be
    repeated.
    """
    entries = spark.read.parquet(index)
    grouped = _grouped_fragments(entries, max_fragments)
    batches = [groups for groups, _ in compaction_steps(grouped, max_fragments, "group")]
    parts = f"{output.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    for groups in batches:
        records = indexed_records(spark, grouped.where(F.col("group").isin(groups)), output, schema_json)
        keyed = with_day(records, time_field, zone)
        if len(batches) == 1:
            write_days(keyed, output, schema_json)
            return
        write_routed(keyed, parts, [DAY_COLUMN], "avro", schema_json, overwrite=False)
    if not batches:
        return
    days = sorted(row[DAY_COLUMN] for row in entries.select(DAY_COLUMN).distinct().collect())
    merged, at_once = read_daily(spark, parts, schema_json), max(1, max_fragments // len(batches))
    for first in range(0, len(days), at_once):
        write_days(merged.where(F.col(DAY_COLUMN).isin(days[first : first + at_once])), output, schema_json)
    fs, written = hadoop_path(spark, parts)
    fs.delete(written, True)


def compaction_savings(before: DataFrame, store: DataFrame) -> DataFrame:
    """Files and bytes that a reader of each day opens before and after compaction.

    ``before`` comes from ``fragment_days``, ``store`` from ``read_daily``.  A
    fragment counts whole for every day it feeds.
    """
    read = before.groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("n_files_read"), F.sum("n_bytes").alias("bytes_read")
    )
    files = store.select(
        DAY_COLUMN, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("n_bytes")
    ).distinct()
    written = files.groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("n_files_written"), F.sum("n_bytes").alias("bytes_written")
    )
    return read.join(written, DAY_COLUMN).select(
        DAY_COLUMN, "n_files_read", "n_files_written", "bytes_read", "bytes_written"
    )


def compact_by_key_and_day(
    spark: SparkSession,
    fragments: Sequence[str],
    output: str,
    key_field: str = "destination",
    schema_json: str = USER_RECORD_JSON,
    time_field: str = "timestamp",
    zone: str = DEFAULT_ZONE,
    key_column: str = "dest",
) -> None:
    """Compact into one file per routing key and local day, key in the path.

    The record keeps its key's exact text; the folder is ``<key_column>=<key>``,
    shortened if the key is too long for one.
    """
    fields = top_level_fields(schema_json)
    assert_disjoint(fragments, output)
    records = read_avro(spark, fragments, schema_json).select(*fields)
    if key_column in records.columns:
        raise ValueError(f"records already have a field named {key_column!r}")
    keyed = with_day(records.withColumn(key_column, folder_key(F.col(key_field))), time_field, zone)
    # Files are found by their folders here; renaming thousands of them to
    # public names would be pure driver-side metadata work.
    write_key_files(keyed, output, [key_column, DAY_COLUMN], schema_json)
