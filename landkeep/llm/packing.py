"""Best-fit packing of texts into sequences of several permitted lengths.

Texts are placed longest first, each into the open sequence that it fills
best.  If none has room, a new sequence is opened at the permitted length that
costs least for what it can still be filled with.  At the end every sequence
shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Permitted sequence lengths in bytes, each byte being one token of a byte-level model.
CAPACITIES = (2048, 4096, 8192, 16384, 32768)
#: Sequence length at which attention costs as much as everything else together.
ATTENTION_LENGTH = 16384
#: Texts packed together at most; more make further groups, which bounds a worker's memory.
GROUP_TEXTS = 1 << 17

PLACEMENT = "doc_id {id}, piece int, start bigint, length int, bin_id bigint, bin_capacity int, bin_offset int"


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear work plus attention."""
    return capacity * (1 + capacity / ATTENTION_LENGTH)


def pack(lengths: np.ndarray, capacities=CAPACITIES, cost: Callable[[int], float] = sequence_cost):
    """(text, start, length, bin, capacity, offset) arrays, one entry per placed piece.

    A text longer than the largest capacity is cut into full pieces and a rest.
    An empty text is placed too, with length 0.  Equal lengths keep their order.
    """
    capacities = sorted(capacities)
    largest = capacities[-1]
    pieces = np.maximum(1, -(-lengths // largest))
    text = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
    size = np.minimum(lengths[text] - start, largest)
    order = np.argsort(-size, kind="stable")
    left = int(size.sum())
    rooms: list[tuple[int, int]] = []  # (free length, bin), sorted
    filled: list[int] = []
    bins, offsets = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    opened: list[int] = []
    for i in order.tolist():
        need = int(size[i])
        at = bisect_left(rooms, (need, -1))
        if at < len(rooms):
            free, into = rooms.pop(at)
        else:
            into = len(opened)
            free = min((c for c in capacities if c >= need), key=lambda c: (cost(c) / max(1, min(c, left)), c))
            opened.append(free)
            filled.append(0)
        bins[i], offsets[i] = into, filled[into]
        filled[into] += need
        left -= need
        if free > need:
            insort(rooms, (free - need, into))
    shrunk = np.array([capacities[bisect_left(capacities, n)] for n in filled], np.int64)
    return text, start, size, bins, shrunk[bins], offsets


def pack_documents(docs: DataFrame, length: Column, id_col: str = "doc_id", capacities=CAPACITIES) -> DataFrame:
    """Where each text of docs goes: one row per piece, whatever the table's other columns.

    Each partition packs its own rows, so nothing is shuffled and no key can
    gather; only ids and lengths are read.  At most a few sequences per
    partition stay unfilled, and those are shrunk.  bin_id is unique over the
    table.  A null length counts as 0; rows with null or repeated ids are
    placed like any other.
    """
    id_type = docs.schema[id_col].dataType
    schema = PLACEMENT.format(id=id_type.simpleString())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_bin = 0
        for group in _groups(batches):
            text, start, size, bins, capacity, offset = pack(group["length"].to_numpy(), capacities)
            order = np.lexsort((offset, bins))
            part = pa.repeat(group["partition"][0], len(order)).to_numpy() if len(order) else np.empty(0, np.int64)
            columns = [
                group["doc_id"].take(pa.array(text[order])).combine_chunks(),
                pa.array(start[order] // max(capacities), pa.int32()),
                pa.array(start[order], pa.int64()),
                pa.array(size[order], pa.int32()),
                pa.array((part << 33) + first_bin + bins[order], pa.int64()),
                pa.array(capacity[order], pa.int32()),
                pa.array(offset[order], pa.int32()),
            ]
            first_bin += int(bins.max()) + 1
            names = ["doc_id", "piece", "start", "length", "bin_id", "bin_capacity", "bin_offset"]
            yield from pa.table(columns, names).to_batches(max_chunksize=1 << 16)

    lengths = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(length, F.lit(0)).cast("bigint").alias("length"),
        F.spark_partition_id().cast("bigint").alias("partition"),
    )
    return lengths.mapInArrow(place, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined into tables of about GROUP_TEXTS rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= GROUP_TEXTS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Placement of every document in byte sequences of the permitted lengths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, F.octet_length("text"))
