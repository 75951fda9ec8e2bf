"""Hard negatives for contrastive training: items of another label that score almost like a positive.

Anchors are clustered by direction.  An item's score with any anchor of a
cluster is at most its length times the cosine of its angle to the cluster's
centre less the cluster's widest angle.  So each cluster needs one list of
items, sorted by that bound; each of its anchors walks the list until no
further item can enter its results.  Results are exact, whatever the clusters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landkeep.llm.components import durable

#: Items and anchors that meet in one task, in vector components; both bound its memory.
CELL_COMPONENTS = 1 << 22
#: Anchors that the cluster centres are fitted on, at most, and the number of centres.
SAMPLE_ANCHORS = 4096
CLUSTERS = 32
#: Scores worked out at a time.
SCORES_AT_ONCE = 1 << 20
POSITIVES = NEGATIVES = 5
#: A negative scores between these percentages of the positive's score.
LOWEST_PERCENT, HIGHEST_PERCENT = 80, 100

FOUND = "anchor bigint, query int, item bigint, score bigint"


def items_of(table: DataFrame, id_col: str, vector_col: str, label: Column) -> DataFrame:
    """(id, label, vector): the rows that can take part, with whole-number components.

    Rows take no part if id, label or vector is null or a component is null or
    not finite.  A component x becomes floor(256 * x).  Of rows that share an
    id the one with the smallest label, then vector, counts.  Vectors shorter
    than the longest count as ending in zeros.
    """
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(256 * x))
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.coalesce(bad, F.lit(True)))
    known = known.select(F.col(id_col).cast("bigint").alias("id"), label.cast("bigint").alias("label"), vector.alias("vector"))
    first = F.min(F.struct("label", "vector")).alias("first")
    return known.where(F.col("label").isNotNull()).groupBy("id").agg(first).select("id", "first.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, ended with zeros up to the width."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster_centres(vectors: np.ndarray, clusters: int = CLUSTERS) -> np.ndarray:
    """Unit vectors around which the given ones lie, by a few passes of spherical k-means."""
    ways = _directions(vectors)
    centres = ways[:: max(1, len(ways) // clusters)][:clusters]
    for _ in range(8):
        nearest = (ways @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, ways)
        centres = _directions(np.where(np.any(sums, axis=1, keepdims=True), sums, centres))
    return centres


def _digits(vectors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as sums of digits times 1, 2^bits, 2^(2 * bits) and so on; the last digit has the sign."""
    digits = []
    while vectors.size and max(vectors.max(), -1 - vectors.min()) >> bits:
        digits.append((vectors & ((1 << bits) - 1)).astype(float))
        vectors = vectors >> bits
    return [*digits, vectors.astype(float)]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two tables.

    Those of whole numbers are exact.  Products that 64 bits do not hold count
    as the largest or smallest number that they hold.
    """
    if left.dtype != np.int64:
        return left @ right.T
    # Sums over products of such digits stay below 2^53, up to which doubles are exact.
    bits = (53 - left.shape[1].bit_length()) // 2
    lefts, rights = _digits(left, bits), _digits(right, bits)
    if len(lefts) == len(rights) == 1:
        return (lefts[0] @ rights[0].T).astype(np.int64)
    out = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(lefts):
        for j, b in enumerate(rights):
            if bits * (i + j) < 64:
                out += (a @ b.T).astype(np.int64) << bits * (i + j)
    about, most = left.astype(float) @ right.T.astype(float), np.iinfo(np.int64).max
    # Near the limit the rounded product may lie on its wrong side, but the exact one then changes its sign.
    over = (np.abs(about) >= 2.0**64) | ((np.abs(about) >= 2.0**62) & ((out < 0) != (about < 0)))
    return np.where(over, np.where(about < 0, -most, most), out)


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first entries of each row: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.searchsorted(rows, rows)
    top = np.arange(len(rows)) - first < keep
    return rows[top], ids[top], scores[top]


def walk(
    anchors: np.ndarray,
    lowest: np.ndarray,
    highest: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    centre: np.ndarray,
    keep: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor row, item id, score) of each anchor's best items with a score from lowest to highest.

    All anchors belong to the cluster around centre.  allowed(anchor rows,
    item rows) says which pairs count.
    """
    kind = np.result_type(anchors, items)
    none = np.iinfo(kind).min if kind == np.int64 else -np.inf  # below every score
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(anchors, axis=1)
    widest = np.arccos(np.clip(_directions(anchors) @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(_directions(items) @ centre, -1, 1))
    # A little more than the exact bound, for rounding.
    bound = lengths * (np.cos(np.maximum(0, angles - widest)) + 1e-6)
    order = np.argsort(-bound, kind="stable")
    bound = bound[order]
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind)
    walking, worst = np.arange(len(anchors)), np.full(len(anchors), none, kind)
    at = 0
    while at < len(order):
        walking = walking[reach[walking] * bound[at] + 0.5 >= np.maximum(worst, lowest)[walking]]
        if not len(walking):
            break
        part = order[at : at + max(64, SCORES_AT_ONCE // len(walking))]
        at += len(part)
        scores = inner_products(anchors[walking], items[part])
        fits = allowed(walking, part) & (scores >= lowest[walking, None]) & (scores <= highest[walking, None])
        scores[~fits] = none
        if len(part) > keep:  # what ranks behind so many of this part cannot enter
            worst[walking] = np.maximum(worst[walking], np.partition(scores, -keep, axis=1)[:, -keep])
        row, column = np.nonzero(fits & (scores >= worst[walking, None]))
        new = walking[row], item_ids[part[column]], scores[row, column]
        found = _best(*(np.concatenate(x) for x in zip(found, new)), keep)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(anchors)) >= keep)
        worst[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return found


def _search(anchors: DataFrame, items: DataFrame, centres: np.ndarray, width: int, counts: tuple[int, int], same_label: bool, keep: int) -> DataFrame:
    """(anchor, query, item, score): the best items for every range of scores that an anchor asks for.

    anchors(id, label, vector, ranges) ask for items of the same label, or of
    another.  Items and anchors are dealt into parts; each part of the one
    meets each part of the other in one task, and the tasks' results are
    ranked once more.
    """
    n_anchors, n_items = counts
    spread = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a_parts = 1 + n_anchors * width // CELL_COMPONENTS
    i_parts = max(1 + n_items * width // CELL_COMPONENTS, -(-spread // a_parts))

    def dealt(table: DataFrame, own: int, other: int, columns: tuple[str, str]) -> DataFrame:
        # Both tables need part numbers of one type: equal numbers of different types go to different tasks.
        part = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(columns[0])
        fresh = [F.col(c).alias(c) for c in table.columns]  # anchors and items may stem from one table
        return table.select(*fresh, part, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(columns[1]))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [np.empty(0, np.int64)] * 4
        if left.num_rows and right.num_rows:
            ranges = left["ranges"].combine_chunks()
            owner = np.repeat(np.arange(left.num_rows), np.diff(ranges.offsets.to_numpy()))
            lowest, highest = (bounds.to_numpy() for bounds in ranges.flatten().flatten())
            query = np.arange(len(owner)) - np.searchsorted(owner, owner)
            vectors, things = _matrix(left["vector"], width), _matrix(right["vector"], width)
            ids, label = left["id"].to_numpy(), left["label"].to_numpy()
            item_ids, item_label = right["id"].to_numpy(), right["label"].to_numpy()
            cluster = (_directions(vectors) @ centres.T).argmax(axis=1)[owner]
            parts = []
            for c in np.unique(cluster):
                own = np.flatnonzero(cluster == c)

                def allowed(rows: np.ndarray, columns: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                    mine = owner[own[rows], None]
                    return ((label[mine] == item_label[columns]) == same_label) & (ids[mine] != item_ids[columns])

                row, item, score = walk(vectors[owner[own]], lowest[own], highest[own], things, item_ids, allowed, centres[c], keep)
                parts.append((ids[owner[own[row]]], query[own[row]], item, score))
            rows = [np.concatenate(x) for x in zip(*parts)]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(x, k) for x, k in zip(rows, kinds)], names=["anchor", "query", "item", "score"])

    left = dealt(anchors, a_parts, i_parts, ("a_part", "i_part")).groupBy("a_part", "i_part")
    right = dealt(items, i_parts, a_parts, ("i_part", "a_part")).groupBy("a_part", "i_part")
    best = Window.partitionBy("anchor", "query").orderBy(F.desc("score"), "item")
    ranked = left.cogroup(right).applyInArrow(meet, FOUND).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= keep)


def mine_hard_negatives(items: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for items(id, label, vector).

    A score is the inner product with the anchor; higher ones come first, then
    smaller ids.  An anchor's positives are its first POSITIVES other items of
    the same label.  For each, the first NEGATIVES items of other labels are
    returned whose score lies between LOWEST_PERCENT and HIGHEST_PERCENT of the
    positive's.  Anchors without positives, and positives without such
    negatives, have no rows.
    """
    items = durable(items)
    anchors = items.where(is_anchor)
    size = items.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector"))).first()
    n_items, n_anchors, width = size[0], size[1], max(1, size[2] or 0)
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE_ANCHORS, max(1, CELL_COMPONENTS // width))).select("vector").toArrow()
    centres = cluster_centres(_matrix(sample["vector"], width)) if sample.num_rows else np.zeros((1, width))

    def search(asking: DataFrame, same_label: bool, keep: int) -> DataFrame:
        return _search(asking, items, centres, width, (n_anchors, n_items), same_label, keep)

    def between(lowest: Column, highest: Column) -> Column:
        return F.struct(lowest.cast("bigint").alias("lowest"), highest.cast("bigint").alias("highest"))

    def percent(score: Column, share: int) -> Column:
        return score.cast("decimal(20,0)") * share / 100

    anything = F.array(between(F.lit(-(2**63) + 1), F.lit(2**63 - 1)))
    found = search(anchors.withColumn("ranges", anything), True, POSITIVES).groupBy("anchor")
    positives = durable(found.agg(F.sort_array(F.collect_list(F.struct("rank", "item", "score"))).alias("positives")))
    # Whole scores: the least of them at or above the percentage, and the greatest at or below.
    ranges = F.transform("positives", lambda p: between(F.ceil(percent(p["score"], LOWEST_PERCENT)), F.floor(percent(p["score"], HIGHEST_PERCENT))))
    asking = anchors.join(positives.select(F.col("anchor").alias("id"), ranges.alias("ranges")), "id")
    negatives = search(asking, False, NEGATIVES).join(positives, "anchor").withColumn("positive", F.get("positives", F.col("query")))
    return negatives.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.item").alias("positive_id"),
        "rank",
        F.col("item").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a seventh of all labels being moved by one."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(items_of(table, "vec_id", "embedding", label), F.col("id") % 100 == 0)
