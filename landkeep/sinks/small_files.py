"""Many small Avro files written by the tasks that hold their records.

On disks mounted as folders Spark's writer starts a process for each file, to
set its permissions, and its committer moves each file once more.  With a file
per key that takes far longer than the records do.  Here each task encodes
its records by whole columns and writes the files itself.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landkeep.operators.routing import ESCAPED_IN_FOLDERS
from landkeep.schemas import struct_of
from landkeep.sinks.files import gather_keys, hadoop_path, write_routed

NO_KEY = "__HIVE_DEFAULT_PARTITION__"


def _joined(*parts: pa.Array | bytes) -> pa.Array:
    """Binary values side by side."""
    return pc.binary_join_element_wise(*(pa.scalar(p, pa.binary()) if isinstance(p, bytes) else p for p in parts), pa.scalar(b"", pa.binary()))


def _avro_longs(numbers: pa.Array) -> pa.Array:
    """Whole numbers as Avro writes them: seven bits a byte, the lowest first."""
    n = pc.fill_null(numbers.cast("int64"), 0).to_numpy(zero_copy_only=False)
    left = ((n << 1) ^ (n >> 63)).view(np.uint64)
    sevens = left[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    more = np.pad(sevens[:, 1:] > 0, ((0, 0), (0, 1)))
    used = np.pad(more[:, :-1], ((0, 0), (1, 0)), constant_values=True)
    data = ((sevens & np.uint64(127)).astype(np.uint8) | (more * np.uint8(128)))[used]
    ends = np.concatenate([[0], used.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _avro_texts(values: pa.Array) -> pa.Array:
    held = pc.fill_null(values.cast(pa.binary()), b"")
    return _joined(_avro_longs(pc.binary_length(held)), held)


def _plain_bytes(values: pa.Array, width: int, backwards: bool = False) -> pa.Array:
    """Values of a fixed width as they lie in memory."""
    start = values.offset * width
    data = np.frombuffer(values.buffers()[1], np.uint8)[start : start + len(values) * width].reshape(-1, width)
    data = np.ascontiguousarray(data[:, ::-1] if backwards else data)
    return pa.Array.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(data)]).cast(pa.binary())


def _avro_lists(lists: pa.Array, items: pa.Array) -> pa.Array:
    """Encoded items joined to the lists that hold them."""
    lists = pc.fill_null(pc.list_value_length(lists), 0)
    ends = np.concatenate([[0], lists.to_numpy(zero_copy_only=False).cumsum()]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), items), pa.scalar(b"", pa.binary()))
    return pc.if_else(pc.equal(lists, 0), pa.scalar(b"\0", pa.binary()), _joined(_avro_longs(lists), joined, b"\0"))


def _given(kind, holders: pa.Array | None, values: pa.Array) -> pa.Array:
    """The values, if none is missing that the type needs; where the holder is null itself, none is needed."""
    if values.null_count and not (isinstance(kind, list) and "null" in kind):
        missing = values.is_null() if holders is None else pc.and_(holders.is_valid(), values.is_null())
        if pc.any(missing).as_py():
            raise ValueError(f"a value is missing or unknown that the Avro type {kind} needs")
    return values


def _encoded(kind, values: pa.Array) -> pa.Array:
    """A column in the binary form of an Avro type; what stands for a null counts only within a union."""
    if isinstance(kind, list):
        types = [(_avro_long(i), k) for i, k in enumerate(kind) if k != "null"]
        # Spark has a struct with a field per type for unions of several.
        columns = [values] if len(types) == 1 else values.flatten()
        out = pa.scalar(_avro_long(kind.index("null")) if "null" in kind else None, pa.binary())
        for (number, own), column in zip(types, columns):
            out = pc.if_else(column.is_valid(), _joined(number, _encoded(own, column)), out)
        return out
    name = kind["type"] if isinstance(kind, dict) else kind
    if name in ("int", "long") and pa.types.is_integer(values.type):
        return _avro_longs(values)
    if name == "bytes" and pa.types.is_decimal(values.type):
        return _joined(_avro_long(16), _plain_bytes(values.cast(pa.decimal128(38, kind["scale"])), 16, backwards=True))
    if name in ("string", "bytes"):
        return _avro_texts(values)
    if name == "boolean":
        return _plain_bytes(pc.fill_null(values, False).cast("uint8"), 1)
    if name in ("float", "double"):
        return _plain_bytes(values, 4 if name == "float" else 8)
    if name == "enum":
        return _avro_longs(_given(kind, values, pc.index_in(values, pa.array(kind["symbols"], values.type))))
    if name == "fixed":
        return pc.fill_null(values.cast(pa.binary()), b"")
    if name == "array":
        items = values.flatten()
        return _avro_lists(values, _encoded(kind["items"], _given(kind["items"], None, items)))
    if name == "map":
        entries = values.cast(pa.list_(pa.struct([("key", values.type.key_type), ("value", values.type.item_type)]))) if pa.types.is_map(values.type) else values
        keys, held = entries.flatten().flatten()
        return _avro_lists(entries, _joined(_avro_texts(keys), _encoded(kind["values"], _given(kind["values"], None, held))))
    if name == "record":
        columns = dict(zip((f.name for f in values.type), values.flatten()))
        return _joined(*(_encoded(f["type"], _given(f["type"], values, columns[f["name"]])) for f in kind["fields"]))
    raise ValueError(f"cannot write {values.type} as the Avro type {kind}")


def _avro_long(n: int) -> bytes:
    return _avro_longs(pa.array([n]))[0].as_py()


def _avro_header(schema_json: str, spark_version: str) -> bytes:
    entries = {"avro.codec": "snappy", "org.apache.spark.version": spark_version, "avro.schema": schema_json}
    texts = [text.encode() for entry in entries.items() for text in entry]
    return b"".join([b"Obj\x01", _avro_long(len(entries)), *(_avro_long(len(text)) + text for text in texts), b"\0"])


def _avro_block(n_records: int, data: bytes, sync: bytes) -> bytes:
    packed = pa.compress(data, codec="snappy", asbytes=True) + crc32(data).to_bytes(4, "big")
    return _avro_long(n_records) + _avro_long(len(packed)) + packed + sync


def write_files(rows: DataFrame, root: str, schema_json: str, location: Callable[[str, str], str]) -> None:
    """Write rows(file, is_record, fields) as Avro files at ``location(root, file)``.

    The rows of one file must follow each other in one task.  Rows that are no
    record only name a file, which may stay without records.
    """
    version, schema = rows.sparkSession.version, json.loads(schema_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
        """The records of each file in a batch: its name, their number and their bytes, which lie side by side."""
        for batch in batches:
            if not batch.num_rows:
                continue
            records = _encoded(schema, batch.filter(batch["is_record"]).to_struct_array())
            ends, data = np.frombuffer(records.buffers()[1], np.int32), memoryview(records.buffers()[2] or b"")
            before = np.concatenate([[0], batch["is_record"].to_numpy(zero_copy_only=False).cumsum()]).tolist()
            runs, first = pc.run_end_encode(batch["file"]), 0
            for file, last in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                i, j = before[first], before[last]
                yield file, j - i, bytes(data[ends[i] : ends[j]]) if j > i else b""
                first = last

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(root)
        made, written, header = set(), 0, _avro_header(schema_json, version)
        for file, own in groupby(blocks(batches), itemgetter(0)):
            target, sync = location(top, file), os.urandom(16)
            folder = target.rpartition("/")[0]
            if folder not in made:
                files.create_dir(folder)
                made.add(folder)
            # A task that runs twice at once must not spoil a finished file.
            hidden = f"{folder}/_{sync.hex()}"
            with files.open_output_stream(hidden) as out:
                out.write(header + sync)
                for _, n_records, data in own:
                    if n_records:
                        out.write(_avro_block(n_records, data, sync))
            files.move(hidden, target)
            written += 1
        yield pa.RecordBatch.from_pydict({"n_files": [written]})

    rows.mapInArrow(write, "n_files bigint").write.format("noop").mode("overwrite").save()


def _folder_name(key: str, value: str | None) -> str:
    escaped = re.sub(ESCAPED_IN_FOLDERS, lambda found: f"%{ord(found[0]):02X}", value or NO_KEY)
    return f"{key}={escaped}"


def write_key_files(df: DataFrame, root: str, keys: Sequence[str], schema_json: str, split_large: bool = False) -> None:
    """Write ``df`` as Avro with one folder per distinct value of its text columns ``keys``.

    The layout is that of ``write_routed``, for keys so many that files are
    small.  Each key is one file; with ``split_large`` keys that hold much of
    the data are spread over several tasks and files.  A new folder on a
    mounted disk appears whole by one rename; any other output, and schemas
    whose types are not those of the columns, are left to Spark's writer.
    """
    spark = df.sparkSession
    fs, final = hadoop_path(spark, root)
    fields = {f.name: f.dataType for f in df.schema if f.name not in keys}
    kinds = [f["type"] for f in json.loads(schema_json)["fields"]]
    plain = all(isinstance(k, str) for kind in kinds for k in (kind if isinstance(kind, list) else [kind]))
    if fs.getUri().getScheme() != "file" or fs.exists(final) or not plain or fields != {f.name: f.dataType for f in struct_of(schema_json)}:
        write_routed(df, root, keys, "avro", schema_json, split_large=split_large)
        return
    names, task = list(keys), f"part-{uuid.uuid4().hex}"
    # Empty keys share the folder of null ones, so they share their file too.
    folders = F.array(*(F.nullif(F.col(key).cast("string"), F.lit("")) for key in keys))
    rows = df.select(F.to_json(folders).alias("file"), F.lit(True).alias("is_record"), *fields)
    if split_large:
        # By ranges of keys and records, so only keys at their borders and large ones have several files.
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        gathered = rows.repartitionByRange(n_tasks, "file", F.xxhash64(*fields))
    else:
        gathered = gather_keys(rows, "file")

    def location(top: str, file: str) -> str:
        folders = "/".join(map(_folder_name, names, json.loads(file)))
        return f"{top}/{folders}/{task}-{TaskContext.get().partitionId():05d}.avro"

    path = final.toUri().getPath().rstrip("/")
    hidden = f"{path.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    _, written = hadoop_path(spark, hidden)
    fs.mkdirs(written)
    write_files(gathered.sortWithinPartitions("file"), written.toUri().getPath(), schema_json, location)
    if not fs.rename(written, final):
        raise OSError(f"could not publish {root}")
