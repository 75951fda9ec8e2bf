"""Audits of the Avro schema texts jobs are given.

A schema catalogue has one row per schema, however large the data is.  Its
texts are checked on the driver, where jobs check theirs before a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landkeep.schemas import compatibility, schema_status
from landkeep.sources.landing import read_table


def reader_schema_validation(schemas: DataFrame) -> DataFrame:
    """Status of every reader schema text."""
    catalogue = schemas.select("schema_id", "schema_json").collect()
    statuses = [(row.schema_id, schema_status(row.schema_json)) for row in catalogue]
    return schemas.sparkSession.createDataFrame(statuses, "schema_id int, status string")


def reader_schema_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reader_schema_validation(read_table(spark, tables_dir, "reader_schemas"))


def reader_writer_compatibility(schemas: DataFrame, listing: DataFrame) -> DataFrame:
    """For each reader schema and each writer schema in use: can it read them, and if not, why?"""
    readers = schemas.select("schema_id", "schema_json")
    writers = readers.join(listing.select("schema_id").distinct(), "schema_id", "left_semi").collect()
    verdicts = [
        (reader.schema_id, writer.schema_id, *compatibility(reader.schema_json, writer.schema_json))
        for reader in readers.collect()
        for writer in writers
    ]
    return schemas.sparkSession.createDataFrame(
        verdicts, "reader_schema_id int, writer_schema_id int, compatible boolean, reason string"
    )


def reader_writer_compatibility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reader_writer_compatibility(
        read_table(spark, tables_dir, "reader_schemas"), read_table(spark, tables_dir, "fragment_files")
    )
