"""What the landing zone knew about a message's user when the message arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landkeep.functions.columns import strict_int32
from landkeep.sources.landing import committed, read_table

#: Records and deliveries of one user are matched in spans of this length, so that no user fills a task alone.
SPAN_SECONDS = 3600
RECORD_FIELDS = ["name", "email", "timestamp", "destination"]


def latest_before(deliveries: DataFrame, records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """deliveries(id, delivered_at, ...) with ``known``, the latest record of the same id at that time, or null.

    records(id, landed_at, fragment, pos, ...) landed at the very moment of a
    delivery are known to it.  Of records landed together the one last by
    fragment, then position, counts.  Each span of a user is worked through
    by itself; what earlier spans ended with is one record for each.
    """
    own = [c for c in records.columns if c != "id"]
    record = F.struct("landed_at", "fragment", "pos", *(c for c in own if c not in ("landed_at", "fragment", "pos")))

    def span(time: str):
        return F.floor(F.unix_micros(time) / (span_seconds * 1_000_000)).alias("span")

    landed = records.select("id", span("landed_at"), F.col("landed_at").alias("at"), record.alias("record"))
    arrived = deliveries.select("id", span("delivered_at"), F.col("delivered_at").alias("at"), F.struct(*deliveries.columns).alias("delivery"))
    rows = arrived.unionByName(landed, allowMissingColumns=True)
    in_order = Window.partitionBy("id", "span").orderBy("at", F.col("record").isNull(), "record.fragment", "record.pos")
    within = rows.withColumn("known", F.last("record", ignorenulls=True).over(in_order)).where("delivery is not null")

    # The last record of each span, and for every span with deliveries the last one before it.
    ends = rows.groupBy("id", "span").agg(F.max_by("record", F.struct("record.landed_at", "record.fragment", "record.pos")).alias("end"))
    earlier = Window.partitionBy("id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("id", "span", F.last("end", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")
    return within.join(carried, ["id", "span"], "left").select("delivery.*", F.coalesce("known", "carried").alias("known"))


def match_messages_to_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivery with the user record that had landed by then."""
    messages = read_table(spark, tables_dir, "messages").withColumn("id", strict_int32("payload")).where("id is not null")
    landed = committed(read_table(spark, tables_dir, "fragment_files")).select("fragment", "landed_at")
    records = read_table(spark, tables_dir, "landed_records").join(landed, "fragment")
    return latest_before(messages.select("message_id", "delivered_at", "id"), records).select(
        "message_id",
        F.unix_millis("delivered_at").alias("delivered_ms"),
        "id",
        F.unix_millis("known.landed_at").alias("landed_ms"),
        *(F.col(f"known.{field}").alias(field) for field in RECORD_FIELDS),
    )


MATCH_MESSAGES_TO_USERS_SQL = """
WITH d AS (SELECT row_number() OVER () AS n, message_id, delivered_at, CAST(payload AS INTEGER) AS id FROM messages
           WHERE regexp_full_match(payload, '[+-]?[0-9]+') AND try_cast(payload AS INTEGER) IS NOT NULL),
r AS (SELECT l.*, f.landed_at FROM landed_records l JOIN fragment_files f USING (fragment) WHERE committed),
k AS (SELECT d.n, max_by(r, (r.landed_at, r.fragment, r.pos)) AS r
      FROM d JOIN r ON d.id = r.id AND r.landed_at <= d.delivered_at GROUP BY d.n)
SELECT message_id, epoch_us(delivered_at) // 1000 AS delivered_ms, id, epoch_us(k.r.landed_at) // 1000 AS landed_ms,
       k.r.name AS name, k.r.email AS email, k.r.timestamp AS timestamp, k.r.destination AS destination
FROM d LEFT JOIN k USING (n)
"""
