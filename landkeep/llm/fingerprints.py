"""Document fingerprints from closed syncmers, in built-in Spark functions.

A text is read as a sequence of UTF-8 bytes, so any script works, with or
without spaces.  Of every run of twelve bytes, those are chosen whose first or
last byte has the lowest rank in it.  The choice depends on the run alone, so
an edit moves no anchor outside itself, and two texts are matched anchor by
anchor, in order, wherever they agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landkeep.llm.columns import let

RUN_BYTES = 12
#: Bytes are dealt into so many ranks, neighbouring letters into different ones.
RANKS = 8
#: Anchors named in a printed fingerprint: those of smallest hash, as unbiased a sample for two texts as for one.
SKETCH_SIZE = 64
#: Ranges of ids in which neighbouring documents are sought, per shuffle partition.
RANGES_PER_PARTITION = 4


def _run_patterns() -> tuple[str, str]:
    """Patterns whose first group is a run with its lowest rank at the start, and one with it at the end."""
    ranked = [f"\\x{byte:02x}" for byte in sorted(range(256), key=lambda byte: byte * 151 % 256)]
    starts, ends = [], []
    for low in range(0, 256, 256 // RANKS):
        own = f"[{''.join(ranked[low : low + 256 // RANKS])}]"
        no_lower = f"[^{''.join(ranked[:low])}]" if low else "."
        starts.append(f"{own}{no_lower}{{{RUN_BYTES - 1}}}")
        ends.append(f"{own}(?<={no_lower}{{{RUN_BYTES}}})")
    return f"(?s)(?=({'|'.join(starts)}))", f"(?s)(?:{'|'.join(ends)})(?<=(.{{{RUN_BYTES}}}))"


def _bytes_as_text(text: Column) -> Column:
    """The text's UTF-8 bytes, each as one character for the patterns."""
    return F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")


def _chosen_runs(chars: Column) -> Column:
    """Hashes of the chosen runs, as two arrays in text order: those with their lowest rank at the start, then at the end."""
    found = (F.regexp_extract_all(chars, F.lit(pattern), F.lit(1)) for pattern in _run_patterns())
    return F.array(*(F.transform(runs, lambda run: F.xxhash64(run)) for runs in found))


def _across(left: Column, right: Column) -> Column:
    """The strip in which every run has bytes of both sides."""
    reach = RUN_BYTES - 1
    return F.concat(F.substring(left, F.greatest(F.length(left) - reach + 1, F.lit(1)), F.lit(reach)), F.substring(right, F.lit(1), F.lit(reach)))


def _joined_anchors(whole: Column, *parts: Column) -> Column:
    """Anchors of a text from the chosen runs of its parts and of the strips between them, in text order."""
    runs = F.concat(*(part[kind] for kind in (0, 1) for part in parts))
    return let(runs, lambda found: F.when((F.size(found) > 0) | (whole == ""), found).otherwise(F.array(F.xxhash64(whole))))


def syncmer_anchors(text: Column) -> Column:
    """array<bigint>: hashes of the chosen runs, those that start with their lowest rank first, each kind in text order.

    A text too short for any is one anchor, all of it; an empty text (or null)
    has none.
    """
    return let(_bytes_as_text(text), lambda chars: let(_chosen_runs(chars), lambda runs: _joined_anchors(chars, runs)))


def split_runs(left: Column, right: Column) -> Column:
    """Chosen runs of the text left + right: those of each part, then those across the border."""

    def runs(parts: Column) -> Column:
        return F.transform(F.array(parts[0], parts[1], _across(parts[0], parts[1])), _chosen_runs)

    return let(F.transform(F.array(left, right), _bytes_as_text), runs)


def edited_anchors(
    kept: Column, cut: Column, added: Column, rest: Column, own: Column | None = None, following: Column | None = None
) -> Column:
    """Anchors of three texts at once: kept + cut, its edited version kept + added, and added + rest.

    The choice of a run depends on it alone, so what the first and the last
    text hold need not be searched again if their ``split_runs`` are given as
    ``own``, split like here, and ``following``, split anywhere.
    """
    found = F.array(split_runs(kept, cut) if own is None else own, split_runs(added, rest) if following is None else following)

    def anchors(parts: Column) -> Column:
        new = F.transform(F.array(parts[2], _across(parts[0], parts[2])), _chosen_runs)

        def joined(runs: Column, new: Column) -> Column:
            ours, theirs = runs[0], runs[1]
            return F.array(
                _joined_anchors(F.concat(parts[0], parts[1]), ours[0], ours[2], ours[1]),
                _joined_anchors(F.concat(parts[0], parts[2]), ours[0], new[1], new[0]),
                _joined_anchors(F.concat(parts[2], parts[3]), theirs[0], theirs[2], theirs[1]),
            )

        return let(found, lambda runs: let(new, lambda fresh: joined(runs, fresh)))

    return let(F.transform(F.array(kept, cut, added, rest), _bytes_as_text), anchors)


def common_anchors(left: Column, right: Column) -> Column:
    """The different anchors that two texts share, as two arrays: in the order of the left text and of the right one."""
    ours = F.array_intersect(left, right)
    return F.array(ours, F.array_intersect(right, ours))


def repeated_anchors(ordered: Column) -> Column:
    """Of sorted anchors the second and later of equal ones, told apart by their number."""

    def number(repeats: Column, h: Column, i: Column) -> Column:
        # Equal anchors are neighbours: go back by ever smaller powers of two as long as they are equal.
        steps = F.transform(F.sequence(F.floor(F.log2(F.size(repeats))).cast("int"), F.lit(0), F.lit(-1)), lambda p: F.call_function("shiftleft", F.lit(1), p))
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(repeats, i - n - step) == h, n + step).otherwise(n))

    repeats = F.array_compact(F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda h, after: F.when(h == after, h)))
    return let(repeats, lambda found: F.transform(found, lambda h, i: F.xxhash64(h, number(found, h, i))))


def likeness(left: Column, right: Column, common: Column | None = None, repeated: Column | None = None) -> Column:
    """Share of all anchors of two texts that both have, in the same order, 0 to 1; two empty texts are alike.

    Anchors that recur count as often as they occur.  The share is lowered by
    the part of the different common anchors that are out of order: those
    whose predecessor among the common ones is not the same in both texts.
    What lies between does not matter, so a passage that is changed, added or
    left out costs only its own anchors.

    Where many texts are compared, ``common``, their ``common_anchors``, and
    ``repeated``, an array of the ``repeated_anchors`` of each, are best made
    as columns before: Spark compiles no expression that stands in a lambda.
    """

    def links(anchors: Column) -> Column:
        return F.transform(anchors, lambda h, i: F.xxhash64(h, F.get(anchors, i - 1)))

    def compared(common: Column, repeated: Column) -> Column:
        ours, theirs = common[0], common[1]
        kept = F.size(F.array_intersect(links(ours), links(theirs))) / F.size(ours)
        in_order = F.when(ours == theirs, F.lit(1.0)).otherwise(kept)
        n_both = F.size(ours) + F.size(F.array_intersect(repeated[0], repeated[1]))
        shared = n_both / (F.size(left) + F.size(right) - n_both)
        return F.when(left == right, F.lit(1.0)).when(F.size(ours) > 0, in_order * shared).otherwise(F.lit(0.0))

    if common is not None and repeated is not None:
        return compared(common, repeated)
    repeated = F.array(*(let(F.sort_array(anchors), repeated_anchors) for anchors in (left, right)))
    return let(common_anchors(left, right), lambda common: let(repeated, lambda repeated: compared(common, repeated)))


def sketch(anchors: Column) -> Column:
    """array<bigint> of bounded length: a hash of all anchors in order, then the smallest different ones."""
    return F.concat(F.array(F.xxhash64(anchors)), F.slice(F.array_distinct(F.sort_array(anchors)), 1, SKETCH_SIZE))


def printed(sketch: Column) -> Column:
    """A text's sketch in hexadecimal, its fingerprint."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, found: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """docs with a struct column next: the row with the next smaller id.

    The row of largest id follows that of the smallest.  Rows are dealt into
    ranges of ids; the first row of a range also goes to the range before it,
    so every range finds all its neighbours by itself.  Rows without an id
    follow the smallest.  ``found`` names further columns and what makes them
    from a row; they are made after the exchange, once for the row itself and
    as the next one.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = docs.agg(F.percentile_approx(id_col, shares, 10 * n_ranges)).first()[0] or []

    def range_of(bounds: list[int]) -> Column:
        bounds = F.array(*(F.lit(b).cast("bigint") for b in bounds))
        return F.size(F.filter(bounds, lambda b: b < F.col(id_col)))

    # The approximate cuts become the largest id that really occurs in each range.
    largest = docs.where(F.col(id_col).isNotNull()).groupBy(range_of(sorted(set(cuts))).alias("range")).agg(F.max(id_col))
    bounds = sorted(row[1] for row in largest.collect())
    own = range_of(bounds)
    before = F.when(F.col(id_col).isin(bounds), F.array(own, (own + 1) % len(bounds))) if bounds else F.lit(None)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.posexplode(F.coalesce(before, F.array(own))).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", F.col(f"row.{id_col}").desc_nulls_last())
    made = F.struct("row.*", *(make(F.col("row")).alias(name) for name, make in found.items()))
    rows = rows.repartition("range").withColumn("row", made)
    return rows.select("row", "guest", F.lead("row").over(order).alias("next")).where("guest = 0").select("row.*", "next")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of docs(doc_id, text) and of an edited version of it.

    The edit replaces the last third of a text by the start of the next
    document, in descending doc_id, the first following the last.  Null texts
    count as empty.  Equal texts have equal fingerprints.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def cut_up(text: Column) -> tuple[Column, Column]:
        cut = F.floor(F.length(text) / 3).cast("int")
        return F.substring(text, F.lit(1), F.length(text) - cut), F.substring(text, F.length(text) - cut + 1, cut)

    # Anchors take more room than their text, so runs are sought after the exchange.
    neighbours = with_next(texts, "doc_id", {"runs": lambda row: split_runs(*cut_up(row["text"]))})
    kept, removed = cut_up(F.col("text"))
    parts = neighbours.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        kept.alias("kept"),
        removed.alias("removed"),
        F.length(removed).alias("cut"),
        F.coalesce("next.text", F.lit("")).alias("following"),
        "runs",
        F.coalesce("next.runs", split_runs(F.lit(""), F.lit(""))).alias("next_runs"),
    )
    added, rest = F.substring("following", F.lit(1), F.col("cut")), F.substring("following", F.col("cut") + 1, F.length("following"))
    parts = parts.withColumns({"added": added, "rest": rest})
    versions = parts.select(
        "doc_id",
        "n_chars",
        F.sha2(F.concat("kept", "added"), 256).alias("edited_sha256"),
        edited_anchors(*map(F.col, ("kept", "removed", "added", "rest", "runs", "next_runs"))).alias("versions"),
    )
    # Steps of their own, since Spark compiles no expression that stands in a lambda and computes it anew wherever it is used.
    own, changed, following = (F.col("versions")[i] for i in range(3))
    ordered = {"own": F.sort_array(own), "changed": F.sort_array(changed), "following": F.sort_array(following)}
    found = versions.select(
        "*",
        common_anchors(own, changed).alias("common_edited"),
        common_anchors(own, following).alias("common_next"),
        sketch(own).alias("sketch"),
        sketch(changed).alias("edited_sketch"),
        *(anchors.alias(name) for name, anchors in ordered.items()),
    )
    return found.withColumns({name: repeated_anchors(F.col(name)) for name in ordered}).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        printed(F.col("sketch")).alias("fingerprint"),
        printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(own, changed, F.col("common_edited"), F.array("own", "changed")).alias("near_edited"),
        likeness(own, following, F.col("common_next"), F.array("own", "following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, its likeness to an edited version and to the next document."""
    return edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
