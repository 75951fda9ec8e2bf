"""Token-id output: texts packed into rows of one length, as binary id matrices.

Best-fit-decreasing packing: texts go longest first into the open row with the
least room that still holds them.  A segment tree over free lengths finds that
row in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, read_ranks

ROW_TOKENS = 4096
#: Id that fills a row's end; free in the vocabulary.
PADDING_ID = 50256
ID_TYPE = np.dtype("<u2")
#: Tokens packed together, which bounds a worker's memory.
GROUP_TOKENS = 1 << 22

PACKED = (
    "row_id bigint, ids binary, n_tokens int, cumulative_lengths array<int>, "
    "position_resets array<int>, doc_ids array<{id}>, doc_offsets array<bigint>"
)


class FreeRows:
    """Rows by free length, with a segment tree that counts them."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(longest + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, free length) of the row with least room of at least need."""
        node = need + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.rows[free].pop(), free


def pack_rows(lengths: list[int], row_tokens: int = ROW_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Rows of (text, start, length) segments; texts over a row's length are split into full rows and a rest."""
    pieces = [
        (min(row_tokens, n - start), -i, start) for i, n in enumerate(lengths) for start in range(0, max(n, 1), row_tokens)
    ]
    rows: list[list[tuple[int, int, int]]] = []
    free_rows = FreeRows(row_tokens)
    for length, i, start in sorted(pieces, reverse=True):
        row, free = free_rows.take(length) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append((-i, start, length))
        free_rows.add(row, free - length)
    return rows


def _matrix(ids: list[np.ndarray], doc_ids: list, doc_id_type: pa.DataType, row_tokens: int, first_row: int) -> Iterator[pa.RecordBatch]:
    """The packed rows of some documents, numbered from first_row."""
    rows = pack_rows([len(x) for x in ids], row_tokens)
    for at in range(0, len(rows), 256):
        part = rows[at : at + 256]
        matrix = np.full((len(part), row_tokens), PADDING_ID, ID_TYPE)
        ends = [np.cumsum([0, *(n for _, _, n in row)]).tolist() for row in part]
        for line, row, end in zip(matrix, part, ends):
            for (i, start, n), to in zip(row, end):
                line[to : to + n] = ids[i][start : start + n]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(first_row + at, first_row + at + len(part)), pa.int64()),
                pa.array([line.tobytes() for line in matrix], pa.binary()),
                pa.array([end[-1] for end in ends], pa.int32()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([end[:-1] for end in ends], pa.list_(pa.int32())),
                pa.array([[doc_ids[i] for i, _, _ in row] for row in part], pa.list_(doc_id_type)),
                pa.array([[start for _, start, _ in row] for row in part], pa.list_(pa.int64())),
            ],
            ["row_id", "ids", "n_tokens", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"],
        )


def packed_token_rows(docs: DataFrame, tokenizer_dir: str | None = None, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of the token ids of docs(doc_id, text), whatever its other columns.

    ids holds row_tokens little-endian 16-bit ids, padded at the end, so a
    file's rows joined together are one matrix.  cumulative_lengths starts
    with 0 and ends with n_tokens; positions restart from 0 at each of
    position_resets.  Segment k is the part of document doc_ids[k] that starts
    at its token doc_offsets[k].  Empty and null texts are segments of length
    0.  Each partition packs its own documents, so nothing is shuffled.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        ids, doc_ids, held, next_row = [], [], 0, None
        for batch in batches:
            next_row = next_row if next_row is not None or not batch.num_rows else batch["partition"][0].as_py() << 33
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = np.array(encoding.encode_ordinary(text.as_py() or ""), ID_TYPE)
                ids.append(tokens)
                doc_ids.append(doc_id)
                held += len(tokens)
                if held >= GROUP_TOKENS:
                    yield from _matrix(ids, doc_ids, batch["doc_id"].type, row_tokens, next_row)
                    next_row += sum(len(x) // row_tokens + 1 for x in ids)
                    ids, doc_ids, held = [], [], 0
        if ids:
            yield from _matrix(ids, doc_ids, batch["doc_id"].type, row_tokens, next_row)

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("partition"))
    return texts.mapInArrow(write, PACKED.format(id=id_type))


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed_token_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
