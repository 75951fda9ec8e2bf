"""Operator reports over the landing-zone tables.

Each report is a ``DataFrame -> DataFrame`` function plus a job that reads
the tables from a folder.  They are plain aggregations and joins, so Spark
aggregates partially before each shuffle; no report collects rows to the
driver.  Next to each job is the DuckDB SQL that states the same result
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landkeep.functions.columns import (
    day_key_or_unknown,
    epoch_ms,
    epoch_ms_to_utc_ntz,
    local_day_key,
    payload_rejection,
    strict_int32,
    user_name,
    utc_day_key,
)
from landkeep.operators import records as rec
from landkeep.schemas import DEFAULT_DESTINATION
from landkeep.sources.landing import committed_records, read_table

# DuckDB forms of the shared expressions, for the SQL statements below.
# Local (Europe/Rome) day key of an epoch-ms column; years past 9999 get '+'.
_LOCAL = "timezone('Europe/Rome', timezone('UTC', make_timestamp({ms} * 1000)))"
_DAY_SQL = (
    "CASE WHEN {ms} IS NULL THEN 'unknown' ELSE "
    "(CASE WHEN year(" + _LOCAL + ") > 9999 THEN '+' ELSE '' END) || "
    "strftime(" + _LOCAL + ", '%Y%m%d') END"
)
_UTC_DAY_SQL = "strftime(make_timestamp({ms} * 1000), '%Y%m%d')"
_COMMITTED_RECORDS_SQL = (
    "(SELECT r.* FROM landed_records r WHERE r.fragment IN "
    "(SELECT fragment FROM fragment_files WHERE committed))"
)
_VALID_SQL = "regexp_full_match({p}, '[+-]?[0-9]+') AND try_cast({p} AS INTEGER) IS NOT NULL"
_REASON_SQL = (
    "CASE WHEN {p} IS NULL THEN 'null' "
    "WHEN NOT regexp_full_match({p}, '[+-]?[0-9]+') THEN 'not_integer' "
    "WHEN try_cast({p} AS INTEGER) IS NULL THEN 'out_of_range' END"
)
_GENERATED_TS_SQL = (
    "epoch_ms(make_timestamptz(2019, 1, "
    "((('0x' || substr(md5('42:' || {x}), 1, 8))::BIGINT % 20) + 1)::INTEGER, 0, 0, 0, 'Europe/Rome'))"
)


def day_sql(ms: str) -> str:
    """DuckDB local day key of an epoch-ms expression."""
    return _DAY_SQL.format(ms=ms)


# --- payload validation ---------------------------------------------------


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Every delivery with its strictly parsed id or the reason it is rejected."""
    p = F.col("payload")
    return messages.select(
        "message_id", "payload", strict_int32(p).alias("id"), payload_rejection(p).alias("reason")
    )


def parse_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_payloads(read_table(spark, tables_dir, "messages"))


PARSE_PAYLOADS_SQL = f"""
SELECT message_id, payload,
       CASE WHEN {_VALID_SQL.format(p='payload')} THEN CAST(payload AS INTEGER) END AS id,
       {_REASON_SQL.format(p='payload')} AS reason
FROM messages
"""


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Deliveries set aside for their payload, by rejection reason."""
    return (
        parse_payloads(messages)
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct("message_id").alias("n_messages"),
        )
    )


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_summary(read_table(spark, tables_dir, "messages"))


QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages
FROM (SELECT message_id, {_REASON_SQL.format(p='payload')} AS reason FROM messages)
WHERE reason IS NOT NULL
GROUP BY reason
"""


# --- record shaping -------------------------------------------------------


def messages_to_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "messages")
    return rec.messages_to_records(messages, keep=("message_id",))


MESSAGES_TO_RECORDS_SQL = f"""
SELECT message_id, CAST(payload AS INTEGER) AS id, 'user ' || payload AS name,
       payload || '@gmail.com' AS email, {_GENERATED_TS_SQL.format(x='payload')} AS timestamp,
       payload AS destination
FROM messages
WHERE {_VALID_SQL.format(p='payload')}
"""


def counter_to_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.counter_to_records(read_table(spark, tables_dir, "counter_ticks"), keep=("value",))


COUNTER_TO_RECORDS_SQL = f"""
SELECT value,
       CAST(((value + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS id,
       'user ' || CAST(value AS VARCHAR) AS name,
       CAST(value AS VARCHAR) || '@gmail.com' AS email,
       {_GENERATED_TS_SQL.format(x='CAST(value AS VARCHAR)')} AS timestamp,
       CAST(((value % 5) + 5) % 5 AS VARCHAR) AS destination
FROM counter_ticks
"""


def conform_user_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "landed_records")
    conformed, _ = rec.conform_user_records(rows, keep=("fragment", "pos"))
    return conformed


CONFORM_USER_RECORDS_SQL = """
SELECT fragment, pos, id, name, email, timestamp,
       coalesce(destination, 'default_destination') AS destination
FROM landed_records
WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL AND timestamp IS NOT NULL
"""


# --- landed-record volumes ------------------------------------------------


def _committed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return committed_records(
        read_table(spark, tables_dir, "landed_records"), read_table(spark, tables_dir, "fragment_files")
    )


def utc_vs_local_day(records: DataFrame) -> DataFrame:
    """Per local day: records, and those on another calendar day in UTC."""
    ms = F.col("timestamp")
    keyed = records.filter(ms.isNotNull()).select(
        local_day_key(ms).alias("local_day"), utc_day_key(ms).alias("utc_day")
    )
    return keyed.groupBy("local_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("utc_day") != F.col("local_day")).alias("n_other_utc_day"),
    )


def utc_vs_local_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utc_vs_local_day(_committed_records(spark, tables_dir))


UTC_VS_LOCAL_DAY_SQL = f"""
SELECT local_day, count(*) AS n_rows, count(*) FILTER (WHERE utc_day <> local_day) AS n_other_utc_day
FROM (SELECT {day_sql('timestamp')} AS local_day,
             (CASE WHEN year(make_timestamp(timestamp * 1000)) > 9999 THEN '+' ELSE '' END)
               || {_UTC_DAY_SQL.format(ms='timestamp')} AS utc_day
      FROM {_COMMITTED_RECORDS_SQL} WHERE timestamp IS NOT NULL)
GROUP BY local_day
"""


def daily_counts_by_destination(records: DataFrame) -> DataFrame:
    """Records per local day and exact destination text."""
    return records.groupBy(
        day_key_or_unknown("timestamp").alias("day"),
        F.coalesce(F.col("destination"), F.lit(DEFAULT_DESTINATION)).alias("destination"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_counts_by_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts_by_destination(_committed_records(spark, tables_dir))


DAILY_COUNTS_BY_DESTINATION_SQL = f"""
SELECT {day_sql('timestamp')} AS day, coalesce(destination, 'default_destination') AS destination,
       count(*) AS n_rows
FROM {_COMMITTED_RECORDS_SQL}
GROUP BY ALL
"""


def days_to_compact(records: DataFrame) -> DataFrame:
    """Compaction plan: per local day, fragments feeding it and its records."""
    return records.groupBy(day_key_or_unknown("timestamp").alias("day")).agg(
        F.count_distinct("fragment").alias("n_fragments"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def days_to_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_compact(_committed_records(spark, tables_dir))


DAYS_TO_COMPACT_SQL = f"""
SELECT {day_sql('timestamp')} AS day, count(DISTINCT fragment) AS n_fragments, count(*) AS n_rows
FROM {_COMMITTED_RECORDS_SQL}
GROUP BY ALL
"""


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records landed more than once: copies and fragments holding them.

    Grouping treats two nulls as equal, as the comparison requires.
    """
    return (
        records.groupBy("id", "name", "email", "timestamp", "destination")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("fragment").alias("n_fragments"),
        )
        .filter(F.col("n_copies") >= 2)
    )


def duplicate_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_records(_committed_records(spark, tables_dir))


DUPLICATE_RECORDS_SQL = f"""
SELECT id, name, email, timestamp, destination, count(*) AS n_copies,
       count(DISTINCT fragment) AS n_fragments
FROM {_COMMITTED_RECORDS_SQL}
GROUP BY ALL
HAVING count(*) >= 2
"""


def approx_distinct_ids_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per local day.

    Sketches merge across partitions, so memory per day stays fixed however
    many records it holds.
    """
    return records.groupBy(day_key_or_unknown("timestamp").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids")
    )


def approx_distinct_ids_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_ids_per_day(_committed_records(spark, tables_dir))


# --- fragment files -------------------------------------------------------


def rows_per_fragment(*record_tables: DataFrame) -> DataFrame:
    """Row count of every fragment that holds rows."""
    frags = None
    for t in record_tables:
        part = t.select("fragment")
        frags = part if frags is None else frags.unionByName(part)
    return frags.groupBy("fragment").agg(F.count(F.lit(1)).alias("n_rows"))


def fragment_size_profile(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """Per writer: files, uncommitted and empty files, rows and largest file."""
    per_file = listing.join(counts, "fragment", "left").withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    )
    return per_file.groupBy("writer").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~F.col("committed")).alias("n_uncommitted"),
        F.count_if(F.col("n_rows") == 0).alias("n_empty"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.max("n_rows").cast("long").alias("max_rows"),
    )


def fragment_size_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = rows_per_fragment(
        read_table(spark, tables_dir, "landed_records"), read_table(spark, tables_dir, "typed_records")
    )
    return fragment_size_profile(read_table(spark, tables_dir, "fragment_files"), counts)


_ROWS_PER_FRAGMENT_SQL = """
(SELECT fragment, count(*) AS n_rows FROM
   (SELECT fragment FROM landed_records UNION ALL SELECT fragment FROM typed_records)
 GROUP BY fragment)
"""

FRAGMENT_SIZE_PROFILE_SQL = f"""
SELECT writer, count(*) AS n_files, count(*) FILTER (WHERE NOT committed) AS n_uncommitted,
       count(*) FILTER (WHERE coalesce(c.n_rows, 0) = 0) AS n_empty,
       CAST(coalesce(sum(c.n_rows), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(max(coalesce(c.n_rows, 0)), 0) AS BIGINT) AS max_rows
FROM fragment_files f LEFT JOIN {_ROWS_PER_FRAGMENT_SQL} c USING (fragment)
GROUP BY writer
"""


def orphan_fragment_report(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """Uncommitted staging files and the rows a careless glob would read."""
    return (
        listing.filter(~F.col("committed"))
        .join(counts, "fragment", "left")
        .select("fragment", "writer", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
    )


def orphan_fragment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = rows_per_fragment(
        read_table(spark, tables_dir, "landed_records"), read_table(spark, tables_dir, "typed_records")
    )
    return orphan_fragment_report(read_table(spark, tables_dir, "fragment_files"), counts)


ORPHAN_FRAGMENT_REPORT_SQL = f"""
SELECT fragment, writer, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows
FROM fragment_files f LEFT JOIN {_ROWS_PER_FRAGMENT_SQL} c USING (fragment)
WHERE NOT committed
"""


# --- deliveries -----------------------------------------------------------


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: deliveries, exact repeats, attempts, span.

    Equal rows are first counted where they lie, so a message delivered
    endlessly does not fill one task.
    """
    cols = ["message_id", "payload", "publish_time", "delivered_at", "delivery_attempt", "attributes"]
    per_row = messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("message_id")
        .agg(
            F.sum("copies").alias("n_deliveries"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_exact_repeats"),
            F.max("delivery_attempt").alias("max_attempt"),
            F.min(epoch_ms("delivered_at")).alias("first_delivered_ms"),
            F.max(epoch_ms("delivered_at")).alias("last_delivered_ms"),
        )
        .filter(F.col("n_deliveries") >= 2)
        .select(
            "message_id",
            F.col("n_deliveries").cast("long").alias("n_deliveries"),
            F.col("n_exact_repeats").cast("long").alias("n_exact_repeats"),
            "max_attempt",
            "first_delivered_ms",
            "last_delivered_ms",
        )
    )


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_report(read_table(spark, tables_dir, "messages"))


REDELIVERY_REPORT_SQL = """
SELECT message_id, sum(copies) :: BIGINT AS n_deliveries,
       (sum(copies) - count(*)) :: BIGINT AS n_exact_repeats,
       max(delivery_attempt) AS max_attempt,
       min(epoch_us(delivered_at) // 1000) AS first_delivered_ms,
       max(epoch_us(delivered_at) // 1000) AS last_delivered_ms
FROM (SELECT message_id, payload, publish_time, delivered_at, delivery_attempt, attributes,
             count(*) AS copies
      FROM messages GROUP BY ALL)
GROUP BY message_id
HAVING sum(copies) >= 2
"""


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its first delivery and how often it was delivered.

    The first delivery is the minimum of (delivered_at, delivery_attempt,
    ...) as a struct, an aggregate Spark computes partially per partition.
    Deliveries tied on both are exact repeats; should they differ anyway,
    a non-null payload, then the smaller payload and publish time, wins.
    """
    first = F.min(
        F.struct(
            F.col("delivered_at").alias("delivered_at"),
            F.col("delivery_attempt").alias("attempt"),
            F.col("payload").isNull().alias("no_payload"),
            F.col("payload").alias("payload"),
            F.col("publish_time").alias("publish_time"),
        )
    )
    return (
        messages.groupBy("message_id")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(
            "message_id",
            F.col("first.payload").alias("payload"),
            epoch_ms("first.publish_time").alias("publish_time_ms"),
            epoch_ms("first.delivered_at").alias("first_delivered_ms"),
            "n_deliveries",
        )
    )


def dedup_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_messages(read_table(spark, tables_dir, "messages"))


DEDUP_MESSAGES_SQL = """
SELECT message_id, first.p AS payload, epoch_us(first.t) // 1000 AS publish_time_ms,
       first_delivered_ms, n_deliveries
FROM (SELECT message_id,
             arg_min({'p': payload, 't': publish_time},
                     (delivered_at, delivery_attempt, payload IS NULL, coalesce(payload, ''), publish_time)) AS first,
             min(epoch_us(delivered_at) // 1000) AS first_delivered_ms,
             count(*) AS n_deliveries
      FROM messages GROUP BY message_id)
"""

# Allowed lateness after a 1-second window closes before a delivery counts as late.
ALLOWED_LATENESS_MS = 60_000
PUBLISH_WINDOW_MS = 1_000


def late_deliveries_per_window(
    messages: DataFrame, window_ms: int = PUBLISH_WINDOW_MS, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Per publish-time window: deliveries, late ones, and the largest delay."""
    pub = epoch_ms("publish_time")
    start = pub - F.pmod(pub, F.lit(window_ms))
    end_delay = epoch_ms("delivered_at") - (start + F.lit(window_ms))
    per_row = messages.select(
        start.alias("window_start_ms"),
        end_delay.alias("delay"),
        (F.unix_micros("delivered_at") >= (start + F.lit(window_ms + lateness_ms)) * 1000).alias("late"),
    )
    return per_row.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if("late").alias("n_late"),
        F.max("delay").alias("max_delay_ms"),
    )


def late_deliveries_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_deliveries_per_window(read_table(spark, tables_dir, "messages"))


LATE_DELIVERIES_PER_WINDOW_SQL = """
SELECT w AS window_start_ms, count(*) AS n_deliveries,
       count(*) FILTER (WHERE epoch_us(delivered_at) >= (w + 1000 + 60000) * 1000) AS n_late,
       max(epoch_us(delivered_at) // 1000 - (w + 1000)) AS max_delay_ms
FROM (SELECT *, (epoch_us(publish_time) // 1000) // 1000 * 1000 AS w FROM messages)
GROUP BY w
"""


def publish_latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 delivery delay (ms) per UTC publish date.

    ``percentile_approx`` keeps a fixed-size summary per date and merges the
    summaries of each partition; its rank error is at most 1/accuracy.
    """
    delay = (F.unix_micros("delivered_at") - F.unix_micros("publish_time")) / F.lit(1000.0)
    day = epoch_ms_to_utc_ntz(epoch_ms("publish_time")).cast("date")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        messages.groupBy(day.alias("publish_date"))
        .agg(F.count(F.lit(1)).alias("n_deliveries"), q.alias("q"))
        .select(
            "publish_date",
            "n_deliveries",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def publish_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_latency_quantiles(read_table(spark, tables_dir, "messages"))


# --- typed records and landing lag ----------------------------------------

TYPED_FIELDS = [
    "rec_id", "created_ms", "created_at", "active", "score", "ratio", "amount",
    "status", "checksum", "tags", "attrs", "origin", "choice",
]


def typed_duplicate_records(typed: DataFrame, listing: DataFrame) -> DataFrame:
    """Typed records of committed fragments landed more than once, by record id.

    One row per rec_id found in at least two rows: copies, fragments holding
    them, and how many distinct versions (all other fields compared, nulls
    equal, NaN equal to NaN) were landed, 1 when every copy is identical.
    """
    records = committed_records(typed, listing)
    version = F.struct(*[F.col(c) for c in TYPED_FIELDS if c != "rec_id"])
    return (
        records.groupBy("rec_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("fragment").alias("n_fragments"),
            F.count_distinct(version).alias("n_versions"),
        )
        .filter(F.col("n_copies") >= 2)
    )


def typed_duplicate_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_duplicate_records(
        read_table(spark, tables_dir, "typed_records"), read_table(spark, tables_dir, "fragment_files")
    )


def landing_lag_per_writer(listing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per windowed writer: how long fragments take to land after their window opens.

    lag_ms is landed_at minus window_start; p50/p90/p99 are approximate
    (rank error at most 1/accuracy), n_files and max_lag_ms exact.
    """
    lag = (F.unix_micros("landed_at") - F.unix_micros("window_start")) / F.lit(1000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        listing.filter(F.col("window_start").isNotNull())
        .groupBy("writer")
        .agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"), F.max(lag).alias("max_lag_ms"))
        .select(
            "writer", "n_files",
            F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
            "max_lag_ms",
        )
    )


def landing_lag_per_writer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_lag_per_writer(read_table(spark, tables_dir, "fragment_files"))


# Counter values per task of the search for missing ranges.
RANGE_BLOCK = 1_000_000


def _joined_ranges(ranges: DataFrame, within: Window) -> DataFrame:
    """Join ranges of ``within`` that follow each other without a gap."""
    starts = F.coalesce(F.col("first_value") > F.lag("last_value").over(within) + 1, F.lit(True))
    numbered = ranges.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(within))
    return numbered.groupBy("block", "run").agg(
        F.min("first_value").alias("first_value"),
        F.max("last_value").alias("last_value"),
        F.min("first_tick_ms").alias("first_tick_ms"),
        F.max("last_tick_ms").alias("last_tick_ms"),
    )


def missing_tick_ranges(ticks: DataFrame, landed: DataFrame, block: int = RANGE_BLOCK) -> DataFrame:
    """Ranges of counter values that no landed record names, to be generated again.

    Ranges are found in blocks of ``block`` consecutive values, one task
    each.  Only those that touch the edge of a block, at most two of each,
    are then joined across blocks.
    """
    names = landed.select("name").distinct()
    ms = epoch_ms("tick_time")
    missing = ticks.withColumn("name", user_name("value")).join(names, "name", "left_anti")
    single = missing.select(
        F.col("value").alias("first_value"), F.col("value").alias("last_value"),
        ms.alias("first_tick_ms"), ms.alias("last_tick_ms"),
        (F.col("value") - F.pmod("value", F.lit(block))).alias("block"),
    )
    ranges = _joined_ranges(single, Window.partitionBy("block").orderBy("first_value"))
    at_edge = (F.col("first_value") == F.col("block")) | (F.col("last_value") == F.col("block") + block - 1)
    edges = ranges.where(at_edge).withColumn("block", F.lit(None).cast("long"))
    joined = _joined_ranges(edges.drop("run"), Window.partitionBy("block").orderBy("first_value"))
    return ranges.where(~at_edge).unionByName(joined).select(
        "first_value",
        "last_value",
        (F.col("last_value") - F.col("first_value") + 1).alias("n_missing"),
        "first_tick_ms",
        "last_tick_ms",
    )


def missing_tick_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "fragment_files").where(F.col("writer") == "generator")
    landed = committed_records(read_table(spark, tables_dir, "landed_records"), listing)
    return missing_tick_ranges(read_table(spark, tables_dir, "counter_ticks"), landed)


MISSING_TICK_RANGES_SQL = """
WITH landed AS (
  SELECT DISTINCT name FROM landed_records
  WHERE fragment IN (SELECT fragment FROM fragment_files WHERE committed AND writer = 'generator')
), missing AS (
  SELECT value, epoch_us(tick_time) // 1000 AS ms, value - row_number() OVER (ORDER BY value) AS run
  FROM counter_ticks WHERE 'user ' || CAST(value AS VARCHAR) NOT IN (SELECT name FROM landed WHERE name IS NOT NULL)
)
SELECT min(value) AS first_value, max(value) AS last_value, count(*) AS n_missing,
       min(ms) AS first_tick_ms, max(ms) AS last_tick_ms
FROM missing GROUP BY run
"""

TYPED_DUPLICATE_RECORDS_SQL = f"""
SELECT rec_id, count(*) AS n_copies, count(DISTINCT fragment) AS n_fragments,
       count(DISTINCT row({", ".join(c for c in TYPED_FIELDS if c != "rec_id")})) AS n_versions
FROM typed_records
WHERE fragment IN (SELECT fragment FROM fragment_files WHERE committed)
GROUP BY rec_id
HAVING count(*) >= 2
"""
