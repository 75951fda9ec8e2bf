"""Small Avro files that tasks write themselves hold what Spark's writer would have written."""

import json
import os

import pytest
from pyspark.errors import PythonException
from landkeep.schemas import USER_RECORD_JSON
from landkeep.sinks.small_files import write_key_files
from landkeep.sources.avro import nullable_fields

KINDS = "id int, name string, email string, timestamp bigint, destination string"
NULLABLE = json.dumps(nullable_fields(json.loads(USER_RECORD_JSON)))


def _folders(root: str) -> set[str]:
    return {os.path.relpath(folder, root) for folder, _, files in os.walk(root) if any(f.endswith(".avro") for f in files)}


def test_a_null_that_the_schema_forbids_is_refused(spark, work):
    df = spark.createDataFrame([(1, None, "e", 0, "d")], KINDS).selectExpr("*", "'k' key")
    with pytest.raises(PythonException, match="missing"):
        write_key_files(df, f"{work}/out", ["key"], USER_RECORD_JSON)
    assert not os.path.exists(f"{work}/out")
