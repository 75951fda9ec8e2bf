"""Byte-level BPE encoding and decoding of whole texts, from a file of token ranks.

Texts are cut by the split pattern; each distinct piece is encoded once and
remembered.  New pieces are encoded together: pieces of similar length lie in
one padded matrix, and in every pass each row merges its leftmost pair of
lowest rank, so each pass makes the matrix one column narrower.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Characters split into pieces at a time, and pieces remembered at most; both bound a worker's memory.
SLICE_CHARS = 1 << 20
REMEMBERED_PIECES = 1 << 18
#: Tokens turned back into bytes at a time.
SLICE_TOKENS = 1 << 20
#: Bytes of a length bucket's matrix, and the piece length from which pairs are kept in a heap instead.
MATRIX_CELLS = 1 << 21
LONG_PIECE = 1 << 10

NO_RANK = np.int32(np.iinfo(np.int32).max)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):  # each pass places one key per free slot; the others move on
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, NO_RANK where the pair does not merge."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        found = np.full(len(keys), NO_RANK, np.int32)
        open_, slots = np.arange(len(keys)), self._slots(keys)
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            found[open_[hit]] = self.merged[slots[hit]]
            on = ~hit & (there != -1)
            open_, slots = open_[on], (slots[on] + 1) & (len(self.keys) - 1)
        return found.reshape(left.shape)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class _PieceNumbers(dict):
    """A number for every piece, given when it is first asked for; new holds the pieces numbered since it was emptied."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class ByteBpe:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self._forget()

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.ranks)  # decoding needs none

    def _forget(self) -> None:
        self.known = _PieceNumbers()
        self.flat = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _merge_rows(self, rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces one after the other, and how many each has; all are merged in one matrix padded to the longest."""
        width = max(map(len, rows))
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = self.byte_ids[np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8)].reshape(-1, width)
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(1, width) >= lengths[:, None]] = NO_RANK
        merged_ids, counts = np.zeros((len(rows), width), np.int32), np.zeros(len(rows), np.int64)
        at = np.arange(len(rows))
        while True:
            lowest = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(at), np.int64)
            merged = ranks[np.arange(len(at)), lowest] if ranks.shape[1] else np.full(len(at), NO_RANK)
            done = merged == NO_RANK
            if done.any():
                merged_ids[at[done], : ids.shape[1]], counts[at[done]] = ids[done], lengths[done]
                if done.all():
                    return merged_ids[np.arange(width) < counts[:, None]], counts
                ids, ranks, lowest, merged, at, lengths = (x[~done] for x in (ids, ranks, lowest, merged, at, lengths))
            row = np.arange(len(at))
            ids[row, lowest] = merged
            keep = np.ones(ids.shape, bool)
            keep[row, lowest + 1] = False
            ids = ids[keep].reshape(len(at), -1)
            keep = np.ones(ranks.shape, bool)
            keep[row, lowest] = False
            ranks = ranks[keep].reshape(len(at), -1)
            lengths = lengths - 1
            for side in (lowest - 1, lowest):  # the merged token's pairs with its neighbours
                near = np.flatnonzero((side >= 0) & (side + 1 < lengths))
                ranks[near, side[near]] = self.pairs.lookup(ids[near, side[near]], ids[near, side[near] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with its pairs in a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        heap = [(int(r), i) for i, r in enumerate(self.pairs.lookup(ids[:-1], ids[1:])) if r != NO_RANK]
        heapq.heapify(heap)
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j >= len(piece) or self.ranks.get(tokens[i] + tokens[j]) != rank:
                continue  # a neighbour was merged away meanwhile
            tokens[i], tokens[j], after[i] = tokens[i] + tokens[j], None, after[j]
            if after[i] < len(piece):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(piece):
                    rank = self.ranks.get(tokens[left] + tokens[after[left]])
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return np.array([self.ranks[t] for t in tokens if t is not None], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces one after the other, and how many each has; a piece that is a token is that token."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, found = np.ones(len(pieces), np.int64), []
        rest = np.flatnonzero(whole < 0)
        rest = rest[np.argsort(lengths[rest], kind="stable")]
        while len(rest):
            shortest = lengths[rest[0]]
            if shortest >= LONG_PIECE:
                bucket = rest[:1]
                ids = self._merge_long(pieces[rest[0]])
                counts[bucket] = len(ids)
            else:
                size = max(1, MATRIX_CELLS // (2 * shortest))
                bucket = rest[: min(size, np.searchsorted(lengths[rest], min(2 * shortest, LONG_PIECE - 1), side="right"))]
                ids, counts[bucket] = self._merge_rows([pieces[i] for i in bucket])
            found.append((bucket, ids))
            rest = rest[len(bucket) :]
        starts = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int32)
        flat[starts[whole >= 0]] = whole[whole >= 0]
        for bucket, ids in found:
            flat[_ranges(starts[bucket], counts[bucket])] = ids
        return flat, counts

    def _slices(self, text: str) -> Iterator[str]:
        """The text in parts that end where a piece certainly ends: before a space between two words."""
        start = 0
        while len(text) - start > SLICE_CHARS and (cut := self.cut.search(text, start + SLICE_CHARS)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text, without special tokens."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        parts: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(texts):
            for part in self._slices(text):
                parts.append((i, self.split.findall(part)))
                chars += len(part)
                if chars >= SLICE_CHARS:
                    self._encode_parts(parts, out)
                    parts, chars = [], 0
        self._encode_parts(parts, out)
        return [np.concatenate(x) for x in out]

    def _encode_parts(self, parts: list[tuple[int, list[str]]], out: list[list[np.ndarray]]) -> None:
        """Append the ids of the parts' pieces to out, merging all pieces not met before at once."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        numbers = [np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)) for _, pieces in parts]
        if self.known.new:
            ids, counts = self.encode_pieces([p.encode("utf-8", "replace") for p in self.known.new])
            self.known.new = []
            self.flat = np.concatenate([self.flat, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        for (i, _), at in zip(parts, numbers):
            out[i].append(self.flat[_ranges(self.starts[at], self.starts[at + 1] - self.starts[at])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        parts = (ids[i : i + SLICE_TOKENS].tolist() for i in range(0, len(ids), SLICE_TOKENS))
        return b"".join(b"".join(map(self.tokens.__getitem__, part)) for part in parts)


def _codec(spark: SparkSession, tokenizer_dir: str | None):
    """A function that gives a worker its codec, built once from the broadcast ranks."""
    shared = spark.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))
    built: list[ByteBpe] = []

    def codec() -> ByteBpe:
        if not built:
            built.append(ByteBpe(shared.value))
        return built[0]

    return codec


def token_ids(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """Column of token id arrays; null texts count as empty and give an empty array."""
    codec = _codec(spark, tokenizer_dir)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = codec().encode([t or "" for t in texts.to_pylist()])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decoded_bytes(spark: SparkSession, ids: Column, tokenizer_dir: str | None = None) -> Column:
    """Column of the bytes that arrays of token ids stand for; null for null."""
    codec = _codec(spark, tokenizer_dir)

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array((None if not a.is_valid else codec().decode(a.values.to_numpy()) for a in arrays), pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every row of docs(doc_id, text), whatever its other columns."""
    spark = docs.sparkSession
    encoded = docs.select("doc_id", token_ids(spark, F.col("text").cast("string"), tokenizer_dir).alias("ids"))
    return encoded.select("doc_id", "ids", decoded_bytes(spark, F.col("ids"), tokenizer_dir).alias("decoded"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
