"""Landing-zone listings and the Parquet tables that describe a landing zone.

A landing zone is a folder of small Avro fragments plus a listing with one
row per fragment file: its path relative to the landing root, writer,
writer schema, window, landing time and whether the writer committed it.
Jobs read only committed fragments: uncommitted files are leftovers of
failed writes that a plain glob would wrongly pick up.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fragment_location(root: str, fragment: str) -> str:
    """Where a listed fragment lives: its path under the landing root.

    Hadoop paths cannot hold ``:`` (fragment names carry ISO instants), so
    each path segment is percent-encoded.
    """
    return f"{root.rstrip('/')}/{quote(fragment, safe='/-_.~')}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, ``<dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def committed(listing: DataFrame) -> DataFrame:
    """Listing rows of fragments the writer committed."""
    return listing.filter(F.col("committed"))


def committed_records(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records whose fragment is committed: a left semi join on the path.

    The listing side has one row per file; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides
    otherwise, so no size assumption is built in.
    """
    keep = committed(listing).select("fragment")
    return records.join(keep, "fragment", "left_semi")


def fragment_paths(
    listing: DataFrame, root: str, where: Column | None = None
) -> list[str]:
    """Full paths of committed fragments, optionally narrowed by ``where``.

    This is file metadata, one string per file, the same list a file scan
    keeps on the driver anyway; no record passes through the driver.
    """
    rows = committed(listing)
    if where is not None:
        rows = rows.filter(where)
    return sorted(fragment_location(root, r.fragment) for r in rows.select("fragment").collect())


def fragment_path_lists(listing: DataFrame, root: str, size: int, where: Column | None = None) -> Iterator[list[str]]:
    """The same paths in lists of about ``size``, one at a time on the driver.

    The lists are dealt by a hash of the path, so none holds many more.
    """
    rows = committed(listing)
    if where is not None:
        rows = rows.filter(where)
    n_lists = -(-rows.count() // size)
    for i in range(n_lists):
        if paths := fragment_paths(rows, root, F.pmod(F.xxhash64("fragment"), F.lit(n_lists)) == i):
            yield paths
