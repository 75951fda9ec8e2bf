"""Shaping inputs into the user record.

The user record is ``id int, name string, email string, timestamp long
(epoch ms), destination string``.  Messages and counter values become user
records with one ``select`` each; landed rows are conformed to the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landkeep.functions.columns import (
    DEFAULT_ZONE,
    is_strict_int32,
    local_midnight_ms,
    modulo_bucket,
    seeded_day,
    strict_int32,
    user_email,
    user_name,
    wrap_to_int32,
)
from landkeep.schemas import DEFAULT_DESTINATION, USER_RECORD_FIELDS

# Generated timestamps fall on local midnights of January 2019, days 1 to 20.
GENERATED_YEAR = 2019
GENERATED_MONTH = 1
GENERATED_DAYS = 20
DAY_SEED = 42
DESTINATIONS = 5


def generated_timestamp(raw: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch ms of local midnight on a seeded day of January 2019."""
    day = seeded_day(raw, DAY_SEED, GENERATED_DAYS)
    return local_midnight_ms(GENERATED_YEAR, GENERATED_MONTH, day, zone)


def message_record_columns(payload: Column) -> list[Column]:
    """User record fields from a valid payload; the raw text names the record.

    ``007`` gives id 7, name ``user 007`` and destination ``007``.
    """
    return [
        strict_int32(payload).alias("id"),
        user_name(payload).alias("name"),
        user_email(payload).alias("email"),
        generated_timestamp(payload).alias("timestamp"),
        payload.alias("destination"),
    ]


def messages_to_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One user record per delivery with a valid payload; others are dropped.

    ``keep`` lists input columns carried in front of the record fields.
    """
    payload = F.col("payload")
    return messages.filter(is_strict_int32(payload)).select(
        *keep, *message_record_columns(payload)
    )


def counter_to_records(counter: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One user record per counter value.

    Only ``id`` is narrowed to 32 bits; name and email keep the full value
    and the destination is the value mod 5.
    """
    v = F.col(value)
    return counter.select(
        *keep,
        wrap_to_int32(v).alias("id"),
        user_name(v).alias("name"),
        user_email(v).alias("email"),
        generated_timestamp(v.cast("string")).alias("timestamp"),
        modulo_bucket(v, DESTINATIONS).alias("destination"),
    )


def required_present(df: DataFrame, required: tuple[str, ...] = ("id", "name", "email", "timestamp")) -> Column:
    """True when no required field of the user record is null."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def conform_user_records(rows: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Shape rows to the user record: schema order and types, default filled.

    Returns (conformed, set_aside): rows with a null required field go to
    ``set_aside`` unchanged instead of failing the write later.
    """
    ok = required_present(rows)
    destination = (
        F.coalesce(F.col("destination"), F.lit(DEFAULT_DESTINATION))
        if "destination" in rows.columns
        else F.lit(DEFAULT_DESTINATION)
    )
    conformed = rows.filter(ok).select(
        *keep,
        F.col("id").cast("int").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("email").cast("string").alias("email"),
        F.col("timestamp").cast("long").alias("timestamp"),
        destination.alias("destination"),
    )
    set_aside = rows.filter(~ok)
    assert conformed.columns[len(keep):] == USER_RECORD_FIELDS
    return conformed, set_aside
