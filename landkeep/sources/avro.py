"""Avro file scans.

Spark resolves each file's writer schema against the reader schema passed as
``avroSchema``: defaults fill missing fields, ``int`` widens to ``long`` and
aliases rename fields.  A ``StructType`` passed with ``.schema()`` would give
null instead of a default, so reader schemas always travel as Avro JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from landkeep.schemas import SchemaError, struct_of, validate_reader_schema

_AVRO_FORMAT: str | None = None


def avro_format(spark: SparkSession) -> str:
    """Name of the Avro data source: ``avro`` when registered, else its class."""
    global _AVRO_FORMAT
    if _AVRO_FORMAT is None:
        jvm = spark.sparkContext._jvm
        try:
            jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
            _AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
        except Exception:
            _AVRO_FORMAT = "avro"
    return _AVRO_FORMAT


def _paths(paths: str | Sequence[str]) -> list[str]:
    out = [paths] if isinstance(paths, str) else list(paths)
    if not out:
        raise FileNotFoundError("no input paths given")
    return out


def _load(spark: SparkSession, reader: DataFrameReader, paths: str | Sequence[str]) -> DataFrame:
    """``reader.load`` for many paths, which go to the JVM as one text.

    PySpark sends the paths of a list one by one, which takes longer than
    listing the files.
    """
    jvm = spark.sparkContext._jvm
    # No path holds a zero character.
    texts = jvm.java.util.regex.Pattern.compile("\0").split("\0".join(_paths(paths)))
    with _few_listing_tasks(spark):
        return DataFrame(reader._jreader.load(texts), spark)


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many small fragments with a few tasks, not one task each."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(max(8, spark.sparkContext.defaultParallelism * 2)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def nullable_fields(schema: dict) -> dict:
    """A copy of a record schema whose top-level fields may also hold null."""
    fields = []
    for field in schema["fields"]:
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        if "null" not in kinds:
            # A default belongs to the first branch of a union.
            kinds = [*kinds, "null"] if "default" in field else ["null", *kinds]
        fields.append({**field, "type": kinds})
    return {**schema, "fields": fields}


def fill_defaults(records: DataFrame, schema: dict) -> DataFrame:
    """Put a field's declared default, where it is a plain value, in place of nulls.

    Also where the schema allows null beside the default's type, as in the
    headers of files that were written with nulls.
    """
    filled = {
        field["name"]: F.coalesce(F.col(field["name"]), F.lit(field["default"]).cast(records.schema[field["name"]].dataType))
        for field in schema["fields"]
        if isinstance(field.get("default"), (str, int, float)) and not isinstance(field["type"], dict)
    }
    return records.withColumns(filled) if filled else records


def read_avro(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema_json: str | None = None,
) -> DataFrame:
    """Read Avro files (paths, folders or globs) as one table.

    With ``schema_json`` every file is resolved against that reader schema,
    which is checked first; without it the files' own schema is used.  Writers
    may have landed nulls in fields that the reader schema declares without
    null: those get the field's default, or stay null if it has none.  A path
    that matches nothing raises instead of giving an empty table.
    """
    reader = spark.read.format(avro_format(spark))
    if schema_json is not None:
        schema = validate_reader_schema(schema_json)
        reader = reader.option("avroSchema", json.dumps(nullable_fields(schema)))
    records = _load(spark, reader, paths)
    return records if schema_json is None else fill_defaults(records, schema)


def no_records(spark: SparkSession, schema_json: str) -> DataFrame:
    """An empty table with the columns of an Avro record schema."""
    return spark.createDataFrame([], struct_of(schema_json))


# Files up to this size are read whole in Spark for their header; the headers of larger ones are opened one by one.
SMALL_FILE_BYTES = 64 << 20
HEADER_BYTES = 1 << 20
WIDER_NUMBERS = ("int", "long", "float", "double")


def writer_schemas(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The different schemas in the headers of Avro files, in text order.

    Only one file of each schema is opened by the driver, and every file too
    large to be read for its header, at most one for SMALL_FILE_BYTES of data.
    """
    files = _load(spark, spark.read.format("binaryFile"), paths)
    # The schema text follows its name in the header and holds no zero byte.
    header = F.decode(F.substring("content", 1, HEADER_BYTES), "ISO-8859-1")
    text = F.regexp_extract(header, r"(?s)avro\.schema([^\x00]*)", 1)
    small = files.where(F.col("length") <= SMALL_FILE_BYTES).groupBy(text.alias("text")).agg(F.min("path").alias("path"))
    samples = small.select("path").union(files.where(F.col("length") > SMALL_FILE_BYTES).select("path"))
    schemas = {header_schema(spark, row.path) for row in samples.toLocalIterator()}
    if not schemas:
        raise FileNotFoundError(f"no Avro file under {paths}")
    return sorted(schemas)


def _defined_once(kind, known: dict[str, object]):
    """A type in which named types that ``known`` has already are only named."""
    if isinstance(kind, list):
        return [_defined_once(k, known) for k in kind]
    if not isinstance(kind, dict):
        return kind
    if "name" in kind and kind["type"] in ("record", "enum", "fixed"):
        name = ".".join(filter(None, (kind.get("namespace"), kind["name"])))
        if known.setdefault(name, kind) != kind:
            raise SchemaError(f"files define the type {name} in different ways")
        if known[name] is not kind:
            return name
    inner = {k: _defined_once(kind[k], known) for k in ("items", "values") if k in kind}
    if "fields" in kind:
        inner["fields"] = [{**f, "type": _defined_once(f["type"], known)} for f in kind["fields"]]
    return {**kind, **inner}


def merged_schema(schemas: Sequence[str]) -> str:
    """One record schema with every top-level field of the given ones, each of which may be null.

    Numbers of one name get the widest of their types; any other difference
    between fields of one name is an error.
    """
    parser = SparkSession.active().sparkContext._jvm.org.apache.avro.Schema
    fields: dict[str, list] = {}
    for text in schemas:
        for field in parser.Parser().parse(text).getFields():
            kind = json.loads(field.schema().toString())
            kinds = [k for k in (kind if isinstance(kind, list) else [kind]) if k != "null"]
            known = fields.setdefault(field.name(), kinds)
            both = [*known, *kinds]
            if known != kinds and len(both) == 2 and all(k in WIDER_NUMBERS for k in both):
                fields[field.name()] = [max(both, key=WIDER_NUMBERS.index)]
            elif known != kinds:
                raise SchemaError(f"files hold the field {field.name()} in different types: {known} and {kinds}")
    known_types: dict[str, object] = {}
    merged = [{"name": n, "type": ["null", *_defined_once(kinds, known_types)], "default": None} for n, kinds in fields.items()]
    return json.dumps({"type": "record", "name": "Merged", "fields": merged})


def read_avro_inferred(spark: SparkSession, path_lists: Sequence[Sequence[str]]) -> DataFrame:
    """Read several path lists with no declared schema, as one table with every field found in any file.

    A field that a record's own file lacks is null.  Neither columns nor rows
    depend on the order of files or lists.  A list that matches no file fails.
    """
    schemas = sorted({text for paths in path_lists for text in writer_schemas(spark, paths)})
    return read_avro(spark, [path for paths in path_lists for path in _paths(paths)], merged_schema(schemas))


def header_schema(spark: SparkSession, path: str) -> str:
    """The writer schema stored in one Avro file's header, as JSON text.

    Only the header is read, through the Avro library that Spark bundles.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(hconf)
    if fs.getFileStatus(hpath).isDirectory():
        files = [
            s.getPath()
            for s in fs.listStatus(hpath)
            if s.getPath().getName().endswith(".avro")
        ]
        if not files:
            raise FileNotFoundError(f"no Avro file under {path}")
        hpath = sorted(files, key=lambda p: p.toString())[0]
    stream = fs.open(hpath)
    try:
        reader = jvm.org.apache.avro.file.DataFileStream(
            stream, jvm.org.apache.avro.generic.GenericDatumReader()
        )
        try:
            return reader.getSchema().toString()
        finally:
            reader.close()
    finally:
        stream.close()
