"""Schema text checks and word counting rules."""

from __future__ import annotations

import json

import pytest

from landkeep.operators.words import count_words, formatted_counts
from landkeep.plans.schema_audit import reader_schema_validation
from landkeep.schemas import (
    USER_RECORD_JSON,
    SchemaError,
    compatibility,
    schema_status,
    validate_reader_schema,
)

RECURSIVE = json.dumps(
    {"type": "record", "name": "Node", "fields": [
        {"name": "id", "type": "int"}, {"name": "next", "type": ["null", "Node"], "default": None}]}
)
INDIRECT = json.dumps(
    {"type": "record", "name": "A", "fields": [{"name": "b", "type": {
        "type": "record", "name": "B", "fields": [{"name": "a", "type": {"type": "array", "items": "A"}}]}}]}
)
OLDER = json.dumps(
    {"type": "record", "name": "UserRecord", "namespace": "example.landing", "fields": [
        {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
        {"name": "email", "type": "string"}, {"name": "timestamp", "type": "long"}]}
)
EVOLVED = json.dumps(
    {"type": "record", "name": "UserRecord", "namespace": "example.landing", "fields": [
        {"name": "id", "type": "long"}, {"name": "name", "type": "string"},
        {"name": "mail", "type": "string", "aliases": ["email"]}, {"name": "timestamp", "type": "long"},
        {"name": "destination", "type": "string", "default": "default_destination"}]}
)
NEEDS_REGION = json.dumps(
    {"type": "record", "name": "UserRecord", "namespace": "example.landing", "fields": [
        {"name": "id", "type": "int"}, {"name": "region", "type": "string"}]}
)


@pytest.mark.parametrize(
    "text,status",
    [
        (USER_RECORD_JSON, "ok"), (OLDER, "ok"), (EVOLVED, "ok"),
        (RECURSIVE, "recursive"), (INDIRECT, "recursive"),
        ('{"type": "record", "name": "X", "fields": [{"name": "id", "type": "int"},', "malformed"),
        ('{"type": "record", "name": "X", "fields": [{"name": "a", "type": "Unknown"}]}', "malformed"),
        ('{"type": "enum", "name": "E"}', "malformed"), ("", "malformed"), (None, "malformed"),
        ('{"type": "enum", "name": "E", "symbols": ["A", "A"]}', "malformed"),
        ('{"type": "record", "name": "1X", "fields": []}', "malformed"),
        ('{"type": "record", "name": "X", "fields": [{"name": "a b", "type": "int"}]}', "malformed"),
        ('{"type": "record", "name": "X", "fields": [{"name": "a", "type": ["int", "int"]}]}', "malformed"),
        ('{"type": "record", "name": "X", "fields": [{"name": "a", "type": "int", "default": "b"}]}', "malformed"),
        ('{"type": "record", "name": "X", "fields": [{"name": "a", "type": "X"}, {"name": "b", "type": "Y"}]}', "malformed"),
    ],
)
def test_schema_status(spark, text, status):
    assert schema_status(text) == status


def test_validate_rejects_before_reading(spark):
    with pytest.raises(SchemaError):
        validate_reader_schema(RECURSIVE)


def test_compatibility_rules(spark):
    assert compatibility(USER_RECORD_JSON, OLDER)[0]  # default fills destination
    assert compatibility(EVOLVED, USER_RECORD_JSON)[0]  # int widens, alias renames
    assert not compatibility(NEEDS_REGION, USER_RECORD_JSON)[0]  # required field, no default
    assert not compatibility(OLDER, EVOLVED)[0]  # long cannot narrow to int


def test_schema_catalogue_is_validated(spark):
    df = spark.createDataFrame([(1, USER_RECORD_JSON), (7, RECURSIVE), (8, "{")], "schema_id int, schema_json string")
    got = {r.schema_id: r.status for r in reader_schema_validation(df).collect()}
    assert got == {1: "ok", 7: "recursive", 8: "malformed"}


def _lines(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return sorted(r.line for r in formatted_counts(count_words(df)).collect())


def test_word_count_simple_pair(spark):
    assert _lines(spark, ["a b c d e", "a b a b"]) == ["a: 3", "b: 3", "c: 1", "d: 1", "e: 1"]


def test_word_count_case_apostrophes_and_non_ascii(spark):
    assert _lines(spark, ["It's it's, IT'S!"]) == ["IT'S: 1", "It's: 1", "it's: 1"]
    assert _lines(spark, ["café 42 a-b"]) == ["a: 1", "b: 1", "caf: 1"]
    assert _lines(spark, ["", "'", "   \t", None]) == ["': 1"]
