"""Record schemas and checks on Avro schema text.

Jobs receive Avro reader schemas as JSON text.  Before any data is read, the
Avro library that Spark bundles parses the text, and Spark's own conversion
refuses recursive records, which no ``StructType`` can hold.  The checks need
an active Spark session.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The user record every job produces: fields, types and the destination default.
USER_RECORD_SCHEMA = {
    "type": "record",
    "name": "UserRecord",
    "namespace": "example.landing",
    "fields": [
        {"name": "id", "type": "int"},
        {"name": "name", "type": "string"},
        {"name": "email", "type": "string"},
        {"name": "timestamp", "type": "long"},
        {"name": "destination", "type": "string", "default": "default_destination"},
    ],
}
USER_RECORD_JSON = json.dumps(USER_RECORD_SCHEMA)

# Default written into ``destination`` when a record has none.
DEFAULT_DESTINATION = "default_destination"

USER_RECORD_FIELDS = ["id", "name", "email", "timestamp", "destination"]

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"
STATUS_RECURSIVE = "recursive"


class SchemaError(ValueError):
    """The schema text is not a usable Avro reader schema."""


def _jvm():
    return SparkSession.active().sparkContext._jvm


def _parsed(text: str):
    return _jvm().org.apache.avro.Schema.Parser().parse(text)


def _sql_type(text: str):
    return _jvm().org.apache.spark.sql.avro.SchemaConverters.toSqlType(_parsed(text)).dataType()


def schema_status(text: str | None) -> str:
    """``ok``, ``malformed`` or ``recursive`` for an Avro schema text."""
    try:
        _parsed(text or "")
    except Py4JJavaError:
        return STATUS_MALFORMED
    try:
        _sql_type(text)
    except Py4JJavaError as refused:
        if "recursive" in str(refused.java_exception.toString()):
            return STATUS_RECURSIVE
    return STATUS_OK


def struct_of(text: str) -> StructType:
    """The columns that Spark gives records of an Avro schema."""
    return StructType.fromJson(json.loads(_sql_type(text).json()))


def validate_reader_schema(text: str) -> dict:
    """Parse and check a reader schema before any read; raise ``SchemaError``."""
    status = schema_status(text)
    if status != STATUS_OK:
        raise SchemaError(f"reader schema is {status}")
    parsed = json.loads(text)
    if not isinstance(parsed, dict) or parsed.get("type") != "record":
        raise SchemaError("reader schema must be a record")
    return parsed


def top_level_fields(text: str) -> list[str]:
    """Field names of a record schema text, in order."""
    return [f["name"] for f in validate_reader_schema(text)["fields"]]


def with_first_field(text: str, field: dict) -> str:
    """A record schema text with one more field in front."""
    schema = json.loads(text)
    return json.dumps({**schema, "fields": [field, *schema["fields"]]})


def with_only_fields(text: str, names: Sequence[str]) -> str:
    """A record schema text with only the named top-level fields, types unchanged."""
    schema = json.loads(text)
    return json.dumps({**schema, "fields": [f for f in schema["fields"] if f["name"] in names]})


def compatibility(reader_text: str | None, writer_text: str | None) -> tuple[bool, str]:
    """Whether data written with ``writer_text`` can be read with ``reader_text``, and why not."""
    for label, text in (("reader", reader_text), ("writer", writer_text)):
        status = schema_status(text)
        if status != STATUS_OK:
            return False, f"{label} schema is {status}"
    checked = _jvm().org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility(
        _parsed(reader_text), _parsed(writer_text)
    )
    faults = [f"{f.getLocation()}: {f.getType()} {f.getMessage()}" for f in checked.getResult().getIncompatibilities()]
    return not faults, "; ".join(faults) or "compatible"
