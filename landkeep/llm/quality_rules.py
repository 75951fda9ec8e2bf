"""Quality rules: text measures and a threshold table, evaluated in one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.columns import WORD_PATTERN, free_name, let, words_of

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

#: Frequent function words of the languages kept; prose in any of them has some.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with",  # English
    "auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu",  # German
    "au avec dans de des du elle en est et la le les par pas pour que qui sur un une",  # French
    "con de del el en es la las lo los no para por que se su un una y",  # Spanish
)

#: (measure, lowest and highest value that passes); None leaves a side open.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of eight that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def starts(by_hash: Column) -> Column:
            def at_if_repeated(w: Column, i: Column) -> Column:
                same = w["hash"].eqNullSafe(F.get(by_hash, i - 1)["hash"]) | w["hash"].eqNullSafe(F.get(by_hash, i + 1)["hash"])
                return F.when(same, w["at"])

            return F.sort_array(F.array_compact(F.transform(by_hash, at_if_repeated)))

        def gaps(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(ordered, starts), gaps)

    count = F.size(hashes) - (WINDOW_WORDS - 1)
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(count, F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS))),
    )
    # Most texts repeat no window, which a distinct count tells without sorting.
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def quality_measures(text: Column) -> Column:
    """Struct of the text's counts; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    stop_words = sorted({word for line in STOP_WORDS for word in line.split()})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup"))).alias("lines"),
            let(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).alias("n_stop_words"),
        ),
    )


def with_quality(docs: DataFrame, text_col: str = "text", into: str = "quality") -> DataFrame:
    """docs with one struct column of measures, ratios and the verdict kept.

    base_failed marks texts of under 20 words or over 30% repeated words; a
    text is kept if it passes that and every threshold.  Null and empty texts
    fail.  Other columns stay as they are; one called like the new one is
    replaced.
    """
    measures = quality_measures(F.col(text_col).cast("string"))

    def judged(m: Column) -> Column:
        base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        n_words = F.greatest(m["n_words"], F.lit(1))
        ratios = {
            "mean_word_chars": m["word_chars"] / n_words,
            "symbols_per_word": m["n_symbols"] / n_words,
            "stop_word_share": m["n_stop_words"] / n_words,
            "duplicate_line_share": m["lines"]["n_dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
        }
        kept = ~base_failed
        for name, lowest, highest in THRESHOLDS:
            kept = kept if lowest is None else kept & (ratios[name] >= lowest)
            kept = kept if highest is None else kept & (ratios[name] <= highest)
        counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")]
        return F.struct(
            *counts,
            m["lines"]["n_dup"].cast("bigint").alias("n_dup_lines"),
            base_failed.alias("base_failed"),
            kept.alias("kept"),
            *(value.alias(name) for name, value in ratios.items()),
        )

    return docs.withColumn(into, let(measures, judged))


def keep_good_quality(docs: DataFrame) -> DataFrame:
    """The rows of docs(text, ...) that pass all quality rules."""
    quality = free_name(docs, "quality")
    return with_quality(docs, into=quality).where(F.col(quality)["kept"]).drop(quality)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, ratios and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    q = with_quality(docs).select("doc_id", "quality.*")
    return q.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *(name for name, _, _ in THRESHOLDS),
    )
