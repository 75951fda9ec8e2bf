"""The table of latest user records."""

from __future__ import annotations

import os

import duckdb
import pytest

from landkeep.plans.latest import LATEST_USER_RECORDS_SQL, read_latest, update_latest
from landkeep.sources.landing import committed, read_table

SCHEMA = "id int, name string, email string, destination string, timestamp long, landed_at int, fragment string, pos long"
# Records made up for the test: null times, ties and a record that is older than what is there.
FIRST = [(1, "old", "e", "a", 5, 1, "f1", 0), (2, "timeless", "e", None, None, 1, "f1", 1), (3, "new", "e", "a", 9, 1, "f1", 2)]
SECOND = [
    (1, "tie, later file", "e", None, 5, 2, "f2", 0), (1, "tie, last position", "e", None, 5, 2, "f2", 1),
    (2, "timed", "e", "b", -1, 2, "f2", 2), (3, "older", "e", "b", 8, 2, "f2", 3), (4, "first seen", "e", "b", None, 2, "f2", 4),
]
WANT = {
    (1, "tie, last position", "e", 5, "default_destination"), (2, "timed", "e", -1, "b"),
    (3, "new", "e", 9, "a"), (4, "first seen", "e", None, "b"),
}


def test_updates_equal_one_run_and_repeats_change_nothing(spark, work):
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in (FIRST, SECOND))
    for landed in (first, second, second, first):
        update_latest(spark, f"{work}/steps", landed)
    update_latest(spark, f"{work}/once", first.unionByName(second))
    for table in ("steps", "once"):
        assert {tuple(r) for r in read_latest(spark, f"{work}/{table}").collect()} == WANT


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_latest_records_match_sql(spark, data_root, work, tables):
    folder = os.path.join(data_root, tables)
    listing = committed(read_table(spark, folder, "fragment_files")).select("fragment", "landed_at")
    update_latest(spark, f"{work}/table", read_table(spark, folder, "landed_records").join(listing, "fragment"))
    con = duckdb.connect()
    for name in ("landed_records", "fragment_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.sql(LATEST_USER_RECORDS_SQL).fetchall()
    assert want and {tuple(r) for r in read_latest(spark, f"{work}/table").collect()} == set(want)
