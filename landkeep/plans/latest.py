"""A table of users with the latest record of each id, kept up to date as fragments land.

The table is a folder of versions.  An update reads the newest finished
version and the newly landed records, and writes the next version beside it,
so readers never see a half-written table and a stopped update is just run
again.  Keeping the latest record is the same however often and in whatever
order records are brought in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.schemas import DEFAULT_DESTINATION
from landkeep.sinks.files import hadoop_path

# What makes a record later than another of the same id, most important first.
ORDER = ["timestamp", "landed_at", "fragment", "pos"]
FIELDS = ["name", "email", "destination"]


def latest_per_id(records: DataFrame) -> DataFrame:
    """The latest record of each id: highest time, null lowest, then by landing time, fragment and position."""
    latest = records.groupBy("id").agg(F.max(F.struct(*ORDER, *FIELDS)).alias("latest"))
    return latest.select("id", "latest.*")


def _finished_versions(spark: SparkSession, table: str) -> list[int]:
    fs, pattern = hadoop_path(spark, f"{table.rstrip('/')}/version=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(int(s.getPath().getParent().getName().removeprefix("version=")) for s in found)


def update_latest(spark: SparkSession, table: str, landed: DataFrame) -> None:
    """Bring newly landed records (with ``landed_at``, ``fragment`` and ``pos``) into the table."""
    versions = _finished_versions(spark, table)
    records = landed.select("id", *ORDER, *FIELDS)
    if versions:
        records = records.unionByName(spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}"))
    following = versions[-1] + 1 if versions else 0
    latest_per_id(records).write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={following}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version as user records."""
    newest = _finished_versions(spark, table)[-1]
    return spark.read.parquet(f"{table.rstrip('/')}/version={newest}").select(
        "id", "name", "email", "timestamp",
        F.coalesce("destination", F.lit(DEFAULT_DESTINATION)).alias("destination"),
    )


LATEST_USER_RECORDS_SQL = """
SELECT id, name, email, timestamp, coalesce(destination, 'default_destination') AS destination
FROM landed_records JOIN fragment_files USING (fragment) WHERE committed
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY timestamp DESC NULLS LAST, landed_at DESC, fragment DESC, pos DESC) = 1
"""
