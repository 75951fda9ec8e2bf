"""Word count jobs over text files and text columns.

The batch job reads text files, counts every distinct word and writes one
``<word>: <count>`` line per word.  The same counting serves the documents
corpus, the top-words ranking and the heavy-hitter report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.operators.words import (
    count_words,
    formatted_counts,
    heavy_hitters,
    top_words,
)
from landkeep.sinks.files import assert_disjoint
from landkeep.sources.landing import read_table
from landkeep.sources.text import read_text_lines, write_text_lines


def word_count(spark: SparkSession, inputs: str | Sequence[str], output: str) -> None:
    """Count the words of text files and write ``word: count`` lines."""
    assert_disjoint(inputs, output)
    counts = count_words(read_text_lines(spark, inputs))
    write_text_lines(formatted_counts(counts), output)


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines written by a text job, as column ``line``."""
    return read_text_lines(spark, output).select(F.col("value").alias("line"))


def word_count_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the text of every document (null text gives nothing).

    Line breaks and the characters trimming removes are all word
    separators, so splitting each document into lines first would yield
    the same words; the whole text is tokenized in one pass instead.
    """
    docs = read_table(spark, tables_dir, "documents")
    return formatted_counts(count_words(docs, "text"))


WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT w || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_split_to_array(
             regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[^a-zA-Z'']+')) AS w
      FROM (SELECT unnest(string_split(text, chr(10))) AS l FROM documents WHERE text IS NOT NULL))
WHERE w <> ''
GROUP BY w
"""


def _text_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "text_lines").select(F.col("line").alias("value"))
    return count_words(lines)


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the text lines, ranked."""
    return top_words(_text_line_counts(spark, tables_dir), k)


_TEXT_LINE_WORDS_SQL = r"""
(SELECT w FROM (SELECT unnest(regexp_split_to_array(
        regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[^a-zA-Z'']+')) AS w
      FROM text_lines) WHERE w <> '')
"""

TOP_WORDS_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank
FROM (SELECT w AS word, count(*) AS n FROM {_TEXT_LINE_WORDS_SQL} GROUP BY w)
ORDER BY n DESC, word ASC
LIMIT 100
"""

# Share of all word occurrences above which a word is a heavy hitter.
HEAVY_HITTER_SHARE = 0.001


def frequent_words_job(spark: SparkSession, tables_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Every word holding at least ``share`` of all occurrences, with its count.

    The counts are exact (partial aggregation makes them as cheap as a
    sketch here); only the total, one number, comes to the driver.
    """
    counts = _text_line_counts(spark, tables_dir)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return heavy_hitters(counts, int(total), share)


FREQUENT_WORDS_SQL = f"""
SELECT word, n AS n_approx
FROM (SELECT w AS word, count(*) AS n, sum(count(*)) OVER () AS total
      FROM {_TEXT_LINE_WORDS_SQL} GROUP BY w)
WHERE n >= 0.001 * total
"""
