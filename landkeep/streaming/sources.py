"""Unbounded sources: broker messages, a counter, and text files.

Messages and counter ticks arrive as files in a folder (the form a broker
export or a landing bucket takes); the rate source stands in for a live
counter.  All are read with Structured Streaming, so offsets are logged in
the query's checkpoint and a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("payload", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("delivered_at", TimestampType()),
        StructField("delivery_attempt", IntegerType()),
        StructField(
            "attributes",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())])),
        ),
    ]
)

COUNTER_SCHEMA = StructType([StructField("value", LongType()), StructField("tick_time", TimestampType())])


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landing as Parquet files in ``folder``, in arrival order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def counter_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counter ticks (``value``, ``tick_time``) landing as Parquet files."""
    reader = spark.readStream.schema(COUNTER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def rate_counter(
    spark: SparkSession, rows_per_batch: int, start_ms: int = 0, advance_ms: int = 1000
) -> DataFrame:
    """A live counter 0, 1, 2, ... as (``value``, ``tick_time``).

    Each micro-batch adds ``rows_per_batch`` values with generation times
    advancing ``advance_ms`` per batch from ``start_ms``; the batches are a
    function of their offsets, so a restart regenerates exactly what was lost.
    """
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("startTimestamp", start_ms)
        .option("advanceMillisPerBatch", advance_ms)
        .load()
        .select("value", F.col("timestamp").alias("tick_time"))
    )


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (``\\n`` ends a line)."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
