"""Text file scans: one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.functions.columns import strip_carriage_return


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files as ``value``.

    Lines end at ``\\n`` only, so a stray ``\\r`` inside a line does not
    split it; one ``\\r`` before the ``\\n`` is dropped, and every other
    character, blanks and control characters included, is kept.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    return raw.select(strip_carriage_return("value").alias("value"))


def write_text_lines(lines: DataFrame, output: str, column: str = "line") -> None:
    """Write one text line per row (``\\n`` after each) to a new folder.

    An existing ``output`` is an error: nothing already there is replaced.
    """
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(output)
