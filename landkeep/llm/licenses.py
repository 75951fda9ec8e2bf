"""License scan: text blocks that contain a license notice, by an exact set-similarity join.

Texts are read in overlapping blocks of words.  A block matches a template if
it contains a given share of the template's different words.  Words are ranked
from rare to frequent over the whole corpus.  A matching block must then hold
one of the few rarest words of the template, so only blocks with such a word
are looked at.  Blocks too short for the share, and those where too few words
follow in rank order, are left out before the words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: letters, digits and all that is not ASCII.  Java matches this several times faster than what excludes the other characters.
WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A block begins at every STEP-th word and is twice as long, so that some block holds all of any STEP words in a row.
STEP = 16
#: Share of a passage's different words that a block must contain.
MIN_CONTAINMENT = 0.8


class Template(NamedTuple):
    """Words that tell a license: a phrase, whose words must follow each other, or a passage, which may be reworded."""

    label: str
    words: str
    phrase: bool = False


#: Names of licenses, then telling sentences of their texts.
TEMPLATES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistributions of source code must retain the above copyright notice this list of conditions"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "the person who associated a work with this deed has dedicated the work"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("mpl", "subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD_PATTERN), F.lit(0))


def _strings(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _ranked_words(docs: DataFrame, templates: Sequence[Template]) -> list[str]:
    """The templates' words from rare to frequent in all texts; no others are counted."""
    vocabulary = sorted({word for t in templates for word in t.words.split()})
    found = docs.select(F.explode(_words(F.col("text"))).alias("word")).where(F.col("word").isin(vocabulary))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _prefixes(spark: SparkSession, templates: Sequence[Template], ranked: list[str]) -> DataFrame:
    """The rarest words of each template, of which a matching block must hold one; a row for each."""
    rank, rows = {word: i for i, word in enumerate(ranked)}, []
    for number, template in enumerate(templates):
        words = sorted(set(template.words.split()), key=rank.__getitem__)
        needed = len(words) if template.phrase else math.ceil(MIN_CONTAINMENT * len(words))
        phrase = template.words.split() if template.phrase else None
        rows += [(words[i], i, number, template.label, words, needed, phrase) for i in range(len(words) - needed + 1)]
    return spark.createDataFrame(
        rows, "word string, place int, template int, label string, words array<string>, needed int, phrase array<string>"
    )


def matching_blocks(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """(doc_id, text_hash, start, template, label, containment, places): every match of a block with a template.

    docs(doc_id, text) may have null and empty texts, which have no blocks,
    and repeated ids, which text_hash tells apart.  start is the block's first
    word, counted from 0.  places are the words where a phrase begins, null
    for passages; each place is given by one block only.
    """
    if any(len(t.words.split()) > STEP for t in templates):
        raise ValueError(f"a template has at most {STEP} words")
    ranked = _ranked_words(docs, templates)
    prefixes = _prefixes(docs.sparkSession, templates, ranked)
    rare = [row["word"] for row in prefixes.select("word").distinct().collect()]
    n_blocks = F.ceil(F.size("all") / STEP).cast("int")
    starts = F.transform(F.sequence(F.lit(1), n_blocks), lambda i: (i - 1) * STEP)
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("all", s + 1, 2 * STEP).alias("block")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("all"))
    held = texts.where(F.arrays_overlap("all", _strings(rare))).select("doc_id", "text_hash", F.inline(blocks))
    held = held.where(F.arrays_overlap("block", _strings(rare))).withColumn("known", F.array_intersect(_strings(ranked), F.col("block")))
    met = held.select("*", F.posexplode("known").alias("at", "word")).join(F.broadcast(prefixes), "word")
    # As many words of both must be left, from this one on, as are needed.
    enough = F.least(F.size("words") - F.col("place"), F.size("known") - F.col("at")) >= F.col("needed")
    common = F.array_intersect("words", "known")
    # A pair that shares several rare words counts at the rarest.
    confirmed = (F.size(common) >= F.col("needed")) & (F.get(common, F.lit(0)) == F.col("word"))
    places = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.when(F.slice("block", i + 1, F.size("phrase")) == F.col("phrase"), F.col("start") + i)),
        lambda place: place.isNotNull(),
    )
    found = met.where(enough).where(confirmed).select(
        "doc_id", "text_hash", "start", "template", "label",
        (F.size(common) / F.size("words")).alias("containment"),
        F.when(F.col("phrase").isNotNull(), places).alias("places"),
    )
    return found.where(F.col("places").isNull() | (F.size("places") > 0))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row for every row of docs(doc_id, text), whatever its other columns.

    n_words counts the text's words; n_phrases, first_word and last_word the
    places of phrases and where the first and the last begin (null if none);
    phrase_labels and labels name the licenses found by phrases and by any
    template, sorted and joined by commas; score is the largest containment.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # Rows repeated with id and text find the same blocks; they count once.
    found = matching_blocks(docs, templates).dropDuplicates(["doc_id", "text_hash", "start", "template"])

    def names(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    by_text = found.groupBy("doc_id", "text_hash").agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0))).alias("n_phrases"),
        F.min(F.get("places", F.lit(0))).alias("first_word"),
        F.max(F.element_at("places", -1)).alias("last_word"),
        names(F.when(F.col("places").isNotNull(), F.col("label"))).alias("phrase_labels"),
        names(F.col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("bigint")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words"))
    own = by_text.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), *by_text.columns[2:])
    return texts.join(own, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).cast("bigint").alias("n_phrases"),
        F.col("first_word").cast("bigint").alias("first_word"),
        F.col("last_word").cast("bigint").alias("last_word"),
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})
