"""Expected quality grade of texts, by ordinal regression on graded ratings.

One set of weights over hashed character runs gives each text a score; ordered
thresholds on that score separate the grades.  The model yields the expected
grade and the probability of the top grade, by which texts are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Grades: how many of two marks a rating gives a text, good writing and no abuse.
GRADES = 3
#: Rated texts learned from at most, drawn by a hash of their ids.
SAMPLE_ROWS = 8000
RUN_BYTES = 3
HASH_BITS = 18
EPOCHS = 25
BATCH_ROWS = 64
LEARNING_RATE = 0.5
WEIGHT_DECAY = 1e-6
#: Runs in fewer texts of the sample than this say nothing and are ignored.
MIN_TEXTS = 20
#: A text is selected if it has the top grade with at least this probability.
MIN_TOP_PROBABILITY = 0.5


def features(text: str) -> np.ndarray:
    """Hashes of the runs of bytes that occur in a text, lower-cased and set between spaces."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").ljust(RUN_BYTES), np.uint8).astype(np.uint32)
    count = len(data) - RUN_BYTES + 1
    mixed = np.zeros(count, np.uint32)
    for i in range(RUN_BYTES):
        mixed = mixed * np.uint32(0x01000193) + data[i : i + count]
    present = np.zeros(1 << HASH_BITS, bool)
    present[(mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class GradeModel:
    """Slot of each hash (-1 if ignored), weight and rarity of each slot, and ordered thresholds between grades."""

    slots: np.ndarray
    weights: np.ndarray
    rarity: np.ndarray
    thresholds: np.ndarray

    def weigh(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the hashes that count, and their shares of the text: rare runs count more."""
        slots = self.slots[found]
        slots = slots[slots >= 0]
        rarity = self.rarity[slots]
        return slots, rarity / max(1e-9, np.sqrt(rarity @ rarity))

    def score(self, weighed: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.array([self.weights[slots] @ shares for slots, shares in weighed])

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """Probability that the grade is at most 0, 1, ...; the last column is 1."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -50, 50)))
        return np.column_stack([below, np.ones(len(scores))])


def train(texts: list[str], grades: list[int], seed: int = 7) -> GradeModel:
    """Fit weights and thresholds by adaptive gradient steps; without ratings all weights stay 0."""
    found = [features(t) for t in texts]
    counts = np.bincount(np.concatenate([np.empty(0, np.int64), *found]), minlength=1 << HASH_BITS)
    frequent = counts >= MIN_TEXTS
    size, slots = int(frequent.sum()), np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
    rarity = np.log(len(texts) / counts[frequent])
    model = GradeModel(slots, np.zeros(size), rarity, np.arange(GRADES - 1) - (GRADES - 2) / 2)
    weighed, target = [model.weigh(f) for f in found], np.array(grades, np.int64)
    weight_sums, threshold_sums = np.full(size, 1e-8), np.full(GRADES - 1, 1e-8)
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS if texts else 0):
        for rows in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH_ROWS)):
            batch, grade = [weighed[i] for i in rows], target[rows]
            cumulative = np.column_stack([np.zeros(len(rows)), model.at_most(model.score(batch))])
            upper, lower = cumulative[np.arange(len(rows)), grade + 1], cumulative[np.arange(len(rows)), grade]
            share = np.maximum(upper - lower, 1e-9)
            by_score = upper + lower - 1
            by_threshold = np.bincount(grade, upper * (1 - upper) / share, GRADES)[:-1]
            by_threshold -= np.bincount(grade, lower * (1 - lower) / share, GRADES)[1:]
            each = np.concatenate([shares * slope for (_, shares), slope in zip(batch, by_score)])
            by_weight = np.bincount(np.concatenate([slots for slots, _ in batch]), each, size)
            steps = (by_weight / len(rows) - WEIGHT_DECAY * model.weights, by_threshold / len(rows))
            for value, total, step in zip((model.weights, model.thresholds), (weight_sums, threshold_sums), steps):
                total += step**2
                value += LEARNING_RATE * step / np.sqrt(total)
            model.thresholds.sort()
    return model


def rated_sample(docs: DataFrame, ratings: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and grades of at most about SAMPLE_ROWS rated documents.

    ratings(doc_id, quality, toxic): quality 1 and toxic 0 are the two good
    marks; rows with a null in either are passed over.
    """
    rated = ratings.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade")).dropna()
    share = SAMPLE_ROWS / max(SAMPLE_ROWS, rated.count())
    drawn = rated.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("grade")), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(drawn, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["grade"], r["text"]))
    return [r["text"] for r in rows], [min(GRADES - 1, max(0, r["grade"])) for r in rows]


def grade_of(text: Column, model: GradeModel, spark: SparkSession) -> Column:
    """Struct of expected_grade and top_probability for a text column; null texts count as empty."""
    fields = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<expected_grade double, top_probability double>")
    def grade(texts: pa.Array) -> pa.Array:
        shared = GradeModel(**fields.value)
        scores = np.array([shared.score([shared.weigh(features(t.as_py() or ""))])[0] for t in texts])
        at_most = shared.at_most(scores)
        expected, top = (1 - at_most).sum(axis=1), 1 - at_most[:, -2]
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(top)], ["expected_grade", "top_probability"])

    return grade(text.cast("string"))


def grade_documents(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """(doc_id, expected_grade, top_probability, selected) for every row of docs(doc_id, text)."""
    model = train(*rated_sample(docs, ratings))
    graded = docs.select("doc_id", grade_of(F.col("text"), model, docs.sparkSession).alias("found")).select("doc_id", "found.*")
    return graded.withColumn("selected", F.col("top_probability") >= MIN_TOP_PROBABILITY)


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade and selection of every document, learned from the rated ones."""
    return grade_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
