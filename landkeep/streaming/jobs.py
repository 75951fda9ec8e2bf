"""Streaming jobs: land records from unbounded sources as windowed files.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  Sinks are Spark's file
sink (its ``_spark_metadata`` log makes each micro-batch's files visible
atomically, so readers of the output root never see a partial batch) or
``foreachBatch`` writes keyed by batch id, which a replayed batch simply
overwrites or finds done.  By default a job processes everything available and stops, as a
backfill or a scheduled run wants; a ``trigger`` such as
``{"processingTime": "10 seconds"}`` keeps it running until it is stopped.

Spark writes one file per key per micro-batch; daily compaction merges
them afterwards.  Holding raw rows in state to make one file per window
would not scale.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landkeep.functions.columns import (
    DEFAULT_ZONE,
    day_key_or_unknown,
    epoch_ms,
    is_listed_record,
    payload_rejection,
    strict_int32,
)
from landkeep.functions.columns import window_start_ms as window_floor_ms
from landkeep.operators.observe import observe_stream_rows
from landkeep.operators.records import counter_to_records, generated_timestamp, messages_to_records
from landkeep.operators.windows import (
    label_start_ms,
    tumbling_window,
    window_label,
    window_start_ms,
)
from landkeep.operators.words import count_words
from landkeep.schemas import USER_RECORD_FIELDS, USER_RECORD_JSON, with_first_field
from landkeep.sinks.batches import start_batch_sink
from landkeep.sinks.files import gather_keys, hadoop_path, publish_file_names, read_routed, write_routed
from landkeep.sources.avro import avro_format, no_records, read_avro

DEST_KEY = "dest"
WINDOW_KEY = "window"
HOUR_KEY = "hour_start_ms"
HOUR_MS = 3_600_000
INPUT_WINDOW = "10 seconds"
# Name under which message jobs report the records of each micro-batch.
LANDED_ROWS = "landed_rows"
OUTPUT_WINDOW = "1 second"

# The user record with the id of the message it was recovered from.
REPLAYED_RECORD_JSON = with_first_field(USER_RECORD_JSON, {"name": "message_id", "type": "string"})

# Arguments of DataStreamWriter.trigger; this one takes all there is, then stops.
Trigger = dict[str, bool | str]
DRAIN: Trigger = {"availableNow": True}


def run_until_drained(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure.

    A query that still runs after ``timeout_s`` goes on, and TimeoutError is
    raised, so that nobody takes its partial output for the whole.
    """
    if timeout_s is not None and not query.awaitTermination(timeout_s):
        raise TimeoutError(f"stream {query.name} still runs after {timeout_s} s")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(
    df: DataFrame,
    output: str,
    checkpoint: str,
    keys: list[str],
    fmt: str,
    schema_json: str | None = None,
    name: str | None = None,
    partition_by: list[str] | None = None,
    trigger: Trigger = DRAIN,
) -> StreamingQuery:
    """Start an append-mode file sink; ``keys`` are both exchange and folder keys.

    ``partition_by`` gives folder keys for an input that is already
    partitioned as wanted.
    """
    routed = gather_keys(df, *keys) if keys else df
    folders = list(keys) + list(partition_by or [])
    writer = (
        routed.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(**trigger)
    )
    if schema_json is not None:
        writer = writer.option("avroSchema", schema_json)
    if folders:
        writer = writer.partitionBy(*folders)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def message_records_windowed(messages: DataFrame) -> DataFrame:
    """Valid deliveries as user records in 1 s publish-time windows.

    The records are first put in 10 s windows and then re-windowed at 1 s;
    the later assignment wins.  Invalid payloads are left to
    ``set_aside_messages``, which a job runs beside this one.
    """
    windowed = tumbling_window(messages, "publish_time", INPUT_WINDOW)
    records = messages_to_records(windowed, keep=("publish_time", "window"))
    rewindowed = tumbling_window(records, "publish_time", OUTPUT_WINDOW)
    return observe_stream_rows(rewindowed, LANDED_ROWS)


# The user record with the start of the output window it was put in.
WINDOWED_RECORD_JSON = with_first_field(USER_RECORD_JSON, {"name": "window_start_ms", "type": "long"})

# Files that a micro-batch writes per publish hour, at most; each window lies whole in one of them.
FILES_PER_HOUR = 4


def messages_to_avro(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Messages to Avro in 1 s publish-time windows, many windows to a file.

    There is a folder per publish hour, and each record carries the start of
    its window.  ``index_windows`` tells which files hold a window.
    """
    records = message_records_windowed(messages)
    start = window_start_ms("window")
    windowed = records.select(
        start.alias("window_start_ms"), *USER_RECORD_FIELDS, window_floor_ms(start, HOUR_MS).alias(HOUR_KEY)
    )
    file = F.pmod(F.xxhash64("window_start_ms"), F.lit(FILES_PER_HOUR))
    return _file_sink(
        gather_keys(windowed, HOUR_KEY, file), output, checkpoint, [], avro_format(messages.sparkSession),
        WINDOWED_RECORD_JSON, "messages_to_avro", [HOUR_KEY], trigger,
    )


def read_message_windows(spark: SparkSession, output: str) -> DataFrame:
    """All records that ``messages_to_avro`` has committed, with ``window_start_ms``."""
    return read_routed(spark, output, "avro", WINDOWED_RECORD_JSON, keys=(HOUR_KEY,))


def index_windows(spark: SparkSession, output: str, index: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Keep an index of the output of ``messages_to_avro``: one row per window and file that holds it.

    It follows the output as a stream of its own, reads only the window field
    of files it has not seen and publishes a folder per micro-batch.
    """
    landed = (
        spark.readStream.format(avro_format(spark))
        .schema("window_start_ms bigint")
        .load(output)
        .select("window_start_ms", F.col("_metadata.file_path").alias("file"))
    )

    def write(batch: DataFrame, folder: str) -> None:
        rows = batch.groupBy("window_start_ms", "file").agg(F.count(F.lit(1)).alias("n_records"))
        rows.write.mode("append").parquet(folder)

    return start_batch_sink(landed, index, checkpoint, write, "index_windows", trigger)


def read_one_window(spark: SparkSession, index: str, start_ms: int) -> DataFrame:
    """The records of one window, from the files that the index names and no others."""
    own = F.col("window_start_ms") == start_ms
    entries = spark.read.parquet(index).where(own).select("file").distinct().collect()
    if not entries:
        return no_records(spark, WINDOWED_RECORD_JSON)
    # File metadata gives paths in URI form, with escapes.
    return read_avro(spark, sorted(unquote(e.file) for e in entries), WINDOWED_RECORD_JSON).where(own)


def messages_to_parquet(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Messages to Parquet in 1 s publish-time windows (``window_start_ms`` folders)."""
    records = message_records_windowed(messages)
    out = records.select(*USER_RECORD_FIELDS, window_start_ms("window").alias("window_start_ms"))
    return _file_sink(out, output, checkpoint, ["window_start_ms"], "parquet", None, "messages_to_parquet", trigger=trigger)


def set_aside_messages(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Deliveries whose payload is not a 32-bit integer, unchanged and with the reason.

    Together with the records of a message job they account for every
    delivery, and can be replayed once their cause is known.
    """
    rejected = messages.withColumn("reason", payload_rejection("payload")).where(F.col("reason").isNotNull())
    return _file_sink(rejected, output, checkpoint, [], "parquet", None, "set_aside_messages", trigger=trigger)


def _publish_hour() -> Column:
    return window_floor_ms(epoch_ms("publish_time"), HOUR_MS).alias(HOUR_KEY)


def land_messages(
    messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN, strict: bool = False
) -> StreamingQuery:
    """Message intake: valid deliveries as Avro user records, one folder per publish hour.

    Others are left to ``set_aside_by_hour``, which runs beside it and keeps
    them with their reason; with ``strict`` they fail the job instead.
    """
    if strict:
        reason = payload_rejection("payload")
        refused = F.raise_error(F.concat(F.lit("invalid payload: "), reason)).cast("string")
        messages = messages.withColumn("payload", F.when(reason.isNull(), F.col("payload")).otherwise(refused))
    records = messages_to_records(messages.withColumn(HOUR_KEY, _publish_hour()), keep=(HOUR_KEY,))
    return _file_sink(records, output, checkpoint, [], avro_format(messages.sparkSession), USER_RECORD_JSON, "land_messages", [HOUR_KEY], trigger)


def set_aside_by_hour(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Message intake: deliveries with an invalid payload and the reason, one folder per publish hour."""
    reason = payload_rejection("payload")
    rejected = messages.where(reason.isNotNull()).select(
        "message_id", "payload", "publish_time", reason.alias("reason"), _publish_hour()
    )
    return _file_sink(rejected, output, checkpoint, [], "parquet", None, "set_aside_by_hour", [HOUR_KEY], trigger)


def intake_per_hour(landed: DataFrame, set_aside: DataFrame) -> DataFrame:
    """Deliveries landed and set aside per publish hour, from both outputs of the message intake."""
    rows = landed.select(HOUR_KEY, F.lit(1).alias("ok")).unionByName(set_aside.select(HOUR_KEY, F.lit(0).alias("ok")))
    return rows.groupBy(F.col(HOUR_KEY).cast("long").alias(HOUR_KEY)).agg(
        F.count_if(F.col("ok") == 1).alias("n_landed"), F.count_if(F.col("ok") == 0).alias("n_set_aside")
    )


def replay_set_aside(set_aside: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Land the set-aside deliveries that hold a whole record as ``id,name,email,destination``.

    ``set_aside`` is the output of ``set_aside_messages`` read as a stream, so
    the checkpoint remembers what was replayed and nothing lands twice.  The
    Avro files keep the message id beside the user record.
    """
    parts = F.split("payload", ",", -1)
    recovered = set_aside.where(is_listed_record("payload")).select(
        "message_id",
        strict_int32(parts[0]).alias("id"),
        parts[1].alias("name"),
        parts[2].alias("email"),
        generated_timestamp(F.col("payload")).alias("timestamp"),
        parts[3].alias("destination"),
    )
    return _file_sink(recovered, output, checkpoint, [], avro_format(set_aside.sparkSession), REPLAYED_RECORD_JSON, "replay_set_aside", trigger=trigger)


def keep_set_aside(set_aside: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """The deliveries that ``replay_set_aside`` cannot recover, unchanged, for a later repair."""
    rest = set_aside.where(~is_listed_record("payload"))
    return _file_sink(rest, output, checkpoint, [], "parquet", None, "keep_set_aside", trigger=trigger)


def generate_to_avro(counter: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Counter ticks to user records in 1 s generation-time windows, as Avro.

    Routed to five destinations (value mod 5); each micro-batch writes one
    file per destination and window, named by the window's start and end.
    """

    def write(batch: DataFrame, folder: str) -> None:
        records = counter_to_records(batch, keep=("tick_time",))
        windowed = tumbling_window(records, "tick_time", OUTPUT_WINDOW)
        routed = windowed.select(
            *USER_RECORD_FIELDS, F.col("destination").alias(DEST_KEY), window_label("window").alias(WINDOW_KEY)
        )
        parts, keys = f"{folder}/_parts", [DEST_KEY, WINDOW_KEY]
        write_routed(routed, parts, keys, "avro", USER_RECORD_JSON, overwrite=False)
        spark = batch.sparkSession
        publish_file_names(
            spark, parts, keys, lambda key: f"{DEST_KEY}={key[DEST_KEY]}/{key[WINDOW_KEY]}.avro", into=folder
        )
        fs, emptied = hadoop_path(spark, parts)
        fs.delete(emptied, True)

    return start_batch_sink(counter, output, checkpoint, write, "generate_to_avro", trigger)


def read_generated_windows(spark: SparkSession, output: str) -> DataFrame:
    """All records that ``generate_to_avro`` has published, with ``window_start_ms`` from the file names."""
    records = read_routed(spark, output, "avro", USER_RECORD_JSON, keys=(DEST_KEY,))
    return records.withColumn("window_start_ms", label_start_ms(F.col("_metadata.file_name")))


DAILY_LANDING_SHARDS = 16


def stream_daily_landing(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    zone: str = DEFAULT_ZONE,
    shards: int = DAILY_LANDING_SHARDS,
    trigger: Trigger = DRAIN,
) -> StreamingQuery:
    """Messages straight into local-day folders of the record timestamp.

    A day folder per record day keeps the folder count small however many
    windows the stream spans.  Record days come from a 20-value hash, so
    each batch is spread over (day, shard) tasks, the shard a hash of the
    whole record: a hot day is written by up to ``shards`` tasks, not one.
    """
    records = messages_to_records(messages)
    out = records.withColumn("day", day_key_or_unknown("timestamp", zone))
    shard = F.pmod(F.xxhash64(*USER_RECORD_FIELDS), F.lit(shards))
    routed = gather_keys(out, "day", shard)
    return _file_sink(routed, output, checkpoint, [], avro_format(messages.sparkSession), USER_RECORD_JSON, "stream_daily_landing", partition_by=["day"], trigger=trigger)


def dedup_messages_stream(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Emit each broker message once, however late a redelivery arrives.

    The set of seen message ids lives in the state store, partitioned by
    message id across the shuffle partitions; with no watermark it is kept
    for good, which is what "however late" requires.
    """
    first = messages.dropDuplicates(["message_id"]).select(
        "message_id", "payload", F.unix_millis("publish_time").alias("publish_time_ms")
    )
    return _file_sink(first, output, checkpoint, [], "parquet", None, "dedup_messages", trigger=trigger)


def message_scan_stream(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Normalise the message stream to payload and publish time (epoch ms)."""
    out = messages.select("payload", F.unix_millis("publish_time").alias("publish_time_ms"))
    return _file_sink(out, output, checkpoint, [], "parquet", None, "message_scan", trigger=trigger)


def windowed_counts_watermarked(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    window: str = INPUT_WINDOW,
    watermark: str = "1 minute",
    trigger: Trigger = DRAIN,
) -> StreamingQuery:
    """Valid records per publish-time window, finalised by a watermark.

    A window is written once the watermark (largest publish time seen minus
    ``watermark``) passes its end; deliveries for finalised windows are
    dropped, and state holds only open windows.
    """
    records = messages_to_records(messages, keep=("publish_time",))
    counts = (
        records.withWatermark("publish_time", watermark)
        .groupBy(F.window("publish_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(
            window_start_ms("w").alias("window_start_ms"),
            F.unix_millis(F.col("w.end")).alias("window_end_ms"),
            "n_records",
        )
    )
    return _file_sink(counts, output, checkpoint, [], "parquet", None, "windowed_counts", trigger=trigger)


# Batches after which their partial results are folded into one total.
FOLD_EVERY = 100


def _running_total_sink(
    df: DataFrame,
    output: str,
    checkpoint: str,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    name: str,
    trigger: Trigger,
    fold_every: int,
) -> StreamingQuery:
    """Write each batch's partial aggregate, and fold them into one total every ``fold_every`` batches.

    Partial results take turns in ``fold_every`` folders and totals in two,
    so the output stays small however long the stream runs.  A replayed batch
    writes the same folders again and counts once.  No state store is needed,
    however many keys the stream holds.
    """
    root = output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(batch_id).cast("long").alias("upto")
        build(batch).select("*", stamp).write.mode("overwrite").parquet(f"{root}/part={batch_id % fold_every}")
        if (batch_id + 1) % fold_every == 0:
            target = f"total-{batch_id // fold_every % 2}"
            # The total before the last one gives way; it is not read again.
            parts = _partials(batch.sparkSession, root).where(F.col("part") != target)
            merge(_unfolded(parts)).select("*", stamp).write.mode("overwrite").parquet(f"{root}/part={target}")

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(name)
        .start()
    )


def _partials(spark: SparkSession, root: str) -> DataFrame:
    return read_routed(spark, root, "parquet")


def _unfolded(parts: DataFrame) -> DataFrame:
    """The newest total and the partial results of the batches after it."""
    is_total = F.col("part").startswith("total")
    newest = parts.where(is_total).agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]
    return parts.where((is_total & (F.col("upto") == newest)) | (~is_total & (F.col("upto") > newest))).drop("part", "upto")


def read_running_total(spark: SparkSession, output: str) -> DataFrame:
    """Partial results that make up the running result of ``tick_rate`` or ``word_count_stream``."""
    return _unfolded(_partials(spark, output))


def tick_rate(
    counter: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Ticks per 1 s window of generation time, none dropped as late."""

    def build(batch: DataFrame) -> DataFrame:
        return (
            tumbling_window(batch, "tick_time", OUTPUT_WINDOW)
            .groupBy(window_start_ms("window").alias("window_start_ms"))
            .agg(
                F.count(F.lit(1)).alias("n_ticks"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )

    return _running_total_sink(
        counter, output, checkpoint, build, merge_tick_rate, "tick_rate", trigger, fold_every
    )


def merge_tick_rate(partials: DataFrame) -> DataFrame:
    """Final ticks per window from the per-batch partials."""
    return partials.groupBy("window_start_ms").agg(
        F.sum("n_ticks").cast("long").alias("n_ticks"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def word_count_stream(
    lines: DataFrame, output: str, checkpoint: str, trigger: Trigger = DRAIN, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Running word count over text files as they arrive (partials per batch)."""
    return _running_total_sink(
        lines, output, checkpoint, lambda b: count_words(b, "value"), merge_word_counts, "word_count", trigger, fold_every
    )


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Final counts per word from the per-batch partials."""
    return partials.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
