"""Word counting: trim, split, count, format.

A word is a maximal run of ASCII letters and apostrophes after the line is
trimmed of characters up to U+0020; case is kept, so ``It's`` and ``it's``
are different words.  Counting is a ``groupBy`` with partial aggregation,
so a very frequent word is pre-counted in every partition before the
shuffle and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landkeep.functions.columns import WORD_PATTERN


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word occurrence (column ``word``).

    Splitting a trimmed line at runs of other characters and dropping empty
    pieces yields exactly the maximal runs of ASCII letters and apostrophes
    (trimmed characters and line breaks are separators themselves), so the
    runs are extracted directly in one pass.
    """
    runs = F.regexp_extract_all(F.col(column), F.lit(f"({WORD_PATTERN})"), 1)
    return lines.select(F.explode(runs).alias("word"))


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Exact count of each distinct word: ``word``, ``n``."""
    return words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_line(word: Column | str = "word", n: Column | str = "n") -> Column:
    """``<word>: <count>``."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(n) if isinstance(n, str) else n
    return F.concat(w, F.lit(": "), c.cast("string"))


def formatted_counts(counts: DataFrame) -> DataFrame:
    """Word counts as text lines (column ``line``)."""
    return counts.select(count_line().alias("line"))


def split_text_lines(docs: DataFrame, column: str = "text") -> DataFrame:
    """Split a text column into its ``\\n``-separated lines (column ``value``)."""
    return docs.select(F.explode(F.split(F.col(column), "\n")).alias("value"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked by count then word.

    ``orderBy(...).limit(k)`` keeps only ``k`` rows per partition before
    merging, so the ranking window runs over at most ``k`` rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select("word", "n", F.row_number().over(order).cast("int").alias("rank"))


def heavy_hitters(counts: DataFrame, total: int, share: float) -> DataFrame:
    """Words whose count is at least ``share`` of all ``total`` occurrences."""
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        "word", F.col("n").alias("n_approx")
    )
