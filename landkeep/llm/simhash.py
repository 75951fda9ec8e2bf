"""SimHash near-duplicate groups: 64-bit text fingerprints linked by Hamming distance.

Two fingerprints can only lie within the distance if, going round their eight
bytes from some starting byte, the differing bits seen so far never exceed a
proportional share of it.  Candidates are therefore looked up by the bytes
that such a chain must leave equal, the chain is followed to its end, and only
then are whole fingerprints compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.columns import free_name
from landkeep.llm.components import connected_components, durable

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 8
#: Hashes whose bits are unpacked at a time, which bounds memory for long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if over half the shingle hashes set it.

    A-Z is lower-cased and words are split at ASCII white space.  Fewer words
    than a shingle make one shingle; no words (or null) give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8", count)
    ones = sum(
        np.unpackbits(hashes[i : i + BLOCK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        for i in range(0, count, BLOCK)
    )
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return simhash(text)


def _segment(bits: Column, i: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * (SEGMENTS - 1 - i % SEGMENTS)).bitwiseAND(F.lit(255))


def _chain_keys(bits: Column) -> Column:
    """Lookup keys: 32 bits that a passing chain leaves equal, for each start and spared byte.

    At up to three differing bits, a chain's first two bytes must be equal and
    its next three may differ in one bit, so two of those three are equal too.
    """
    keys = []
    for start in range(SEGMENTS):
        for spared in (2, 3, 4):
            key = F.lit(start * 8 + spared).cast("bigint")
            for i in (i for i in range(5) if i != spared):
                key = F.shiftleft(key, 8).bitwiseOR(_segment(bits, start + i))
            keys.append(key)
    return F.array(*keys)


def _chain_holds(differing: Column, max_bits: int) -> Column:
    """Whether some start keeps every cumulative difference within its proportional budget."""
    counts = [F.bit_count(_segment(differing, i)) for i in range(SEGMENTS)]
    holds = F.lit(False)
    for start in range(SEGMENTS):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, SEGMENTS + 1):
            total = total + counts[(start + length - 1) % SEGMENTS]
            within = within & (total <= max_bits * length // SEGMENTS)
        holds = holds | within
    return holds


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints of prints(bits) that differ in at most max_bits bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the lookup keys find pairs of up to three differing bits")
    keyed = prints.select("bits", F.explode(_chain_keys(F.col("bits"))).alias("key"))
    left, right = keyed.withColumnRenamed("bits", "a"), keyed.withColumnRenamed("bits", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # The distance is repeated first in the join so that far pairs never leave it.
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
    pairs = left.join(right, (left.key == right.key) & near).select("a", "b")
    return pairs.where(_chain_holds(F.col("a").bitwiseXOR(F.col("b")), max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs, whatever its other columns.

    Equal fingerprints are first reduced to one, so copies never meet in
    pairs.  component_id is the smallest id of the rows that links connect;
    null ids are passed over and get the id of their group (null if it has
    none).  Null and empty texts share fingerprint zero.  An empty table gives
    an empty result.
    """
    text = F.col(text_col).cast("string")
    signed = durable(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(text, shingle_words).alias("bits")))
    prints = durable(signed.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(prints, max_bits))
    grouped = prints.join(roots, prints.bits == roots.node)
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(lowest, "root").select("bits", "component_id")
    alone = prints.join(linked, "bits", "left_anti").select("bits", F.col("first_id").alias("component_id"))
    return signed.join(linked.union(alone), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text, ...) with one row of each near-duplicate group, that of smallest id.

    Rows are told apart by id and text: of different texts under one id only
    those go that have a copy elsewhere.  Of rows repeated with id and text
    one stays.  Rows without an id come last.
    """
    row_hash = free_name(docs, "row_hash")
    hashed = docs.withColumn(row_hash, F.xxhash64("doc_id", "text"))
    rows = hashed.select("text", F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row_hash).alias("hash")).alias("row"))
    first = near_duplicate_groups(rows, "row").where("doc_id = component_id").select(F.col("doc_id.hash").alias(row_hash))
    return hashed.join(first, row_hash, "left_semi").dropDuplicates([row_hash]).select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document; three-word shingles, three bits."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
