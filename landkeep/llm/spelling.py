"""Spelling variants: words of a corpus grouped under their frequent near spellings.

Two words are near if one letter is inserted, deleted or replaced.  Then the
first or the last half of their letters agrees, so words meet in cells by
those halves.  In a cell, one bit stands for each word and one set of bits for
each letter at each position.  A word is read letter by letter against all
words of the cell at once: a few word-wide operations keep the sets that agree
so far without an error and with one.  Bits lie in order of frequency, so the
lowest one set is the most frequent near word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.components import durable

#: Letters that make up a word; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 6
MIN_OCCURRENCES = 5
#: A near word is a word's form if it occurs at least so many times as often.
FORM_RATIO = 5
#: One in so many occurrences loses a letter, by checksum of document and word.
DAMAGE_EVERY = 199
#: Letters of all words that meet in one cell on average, and from which one half's words are spread over several cells.
CELL_LETTERS = 1 << 14
#: Words read against a cell at a time, which bounds memory.
READ_AT_ONCE = 512

FOUND = "word string, n_near bigint, form string, form_n bigint"


def damaged(doc_id: Column, word: Column) -> Column:
    """The word, or, for one in DAMAGE_EVERY by checksum, the word without one letter."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (checksum % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(checksum % DAMAGE_EVERY == 0, shorter).otherwise(word)


def word_counts(docs: DataFrame, damage: bool = False) -> DataFrame:
    """(word, n) for the words of docs(doc_id, text) that are long and frequent enough.

    With damage, some occurrences lose a letter first, as test data for
    whoever looks for misspellings.  Null texts have no words; a null doc_id
    counts as an empty one.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", CAPITALS, SMALL).alias("word"))
    if damage:
        words = words.select(damaged(F.col("doc_id"), F.col("word")).alias("word")).where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def _entries(words: DataFrame) -> DataFrame:
    """Every word once for each half by which it can meet a near word.

    The half's length follows from the shorter word of a pair, which is the
    word itself or one letter shorter; half is that shorter length.
    """
    length = F.length("word")
    halves = F.array(*(F.struct((length - less).alias("half"), F.lit(last).alias("last")) for less in (0, 1) for last in (False, True)))
    size = F.floor(F.col("half") / 2).cast("int")
    text = F.when(F.col("last"), F.substring("word", length - size + 1, size)).otherwise(F.substring("word", F.lit(1), size))
    return words.select("word", "n", F.inline(halves)).withColumn("key", F.xxhash64("half", "last", text))


def _cells(words: DataFrame) -> DataFrame:
    """Entries dealt into cells of bounded size, words of very different length into different ones.

    A half that very many words share is cut into parts; each part of the
    askers meets each part of the known words in a cell of their own.
    """
    entries = _entries(words)
    letters = F.sum(F.length("word"))
    n_cells = 1 + 4 * (words.agg(letters).first()[0] or 0) // CELL_LETTERS
    crowded = entries.groupBy("key").agg(letters.alias("letters")).where(F.col("letters") > CELL_LETTERS)
    crowded = crowded.select("key", F.ceil(F.col("letters") / CELL_LETTERS).alias("parts"))
    dealt = entries.join(crowded, "key", "left")
    cell = F.xxhash64(F.pmod("key", F.lit(n_cells)), F.length(F.bin(F.floor(F.col("half") / 32))))
    both = F.array(F.struct(F.lit(True).alias("asks"), F.lit(True).alias("known"), cell.alias("cell")))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))

    def part(asks: bool, row: Column, column: Column) -> Column:
        return F.struct(F.lit(asks).alias("asks"), F.lit(not asks).alias("known"), F.xxhash64("key", row, column).alias("cell"))

    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    parted = F.concat(F.transform(every, lambda i: part(True, own, i)), F.transform(every, lambda i: part(False, i, own)))
    return dealt.select("word", "n", "half", "last", F.inline(F.when(F.col("parts").isNull(), both).otherwise(parted)))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded with zeros, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes = np.zeros((len(words), int(lengths.max(initial=0))), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = flat
    return codes, lengths


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as 64-bit words, the first flag in the lowest bit."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


class PositionIndex:
    """For each position and letter, the set of words with that letter there."""

    def __init__(self, words: list[str]):
        codes, lengths = _letters(words)
        self.letters = np.unique(codes)
        if self.letters[:1].tolist() != [0]:
            self.letters = np.concatenate([np.zeros(1, np.uint32), self.letters])
        known = np.searchsorted(self.letters, codes)
        # One position before the first and two after the last hold no letters.
        self.longest = codes.shape[1]
        self.sets = np.zeros((self.longest + 3, len(self.letters) + 1, -(-len(words) // 64)), np.uint64)
        for position in range(self.longest):
            self.sets[position + 1] = _bits(known[:, position] == np.arange(len(self.letters) + 1)[:, None])
        self.sets[:, 0] = 0
        self.of_length = {int(n): _bits(lengths == n) for n in np.unique(lengths)}
        self.nothing = np.zeros(self.sets.shape[2], np.uint64)

    def near(self, words: list[str], half: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Sets of words one letter away, a row for each of the given words, which are all of one length.

        A row holds only the pairs whose shorter word has half letters and
        which meet first by that half: by the last half only if the first
        halves differ.  So no pair is found by two entries of a word.
        """
        codes, lengths = _letters(words)
        length = int(lengths[0])
        if length > self.longest + 1:
            return np.zeros((len(words), len(self.nothing)), np.uint64)
        place = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        place[self.letters[place] != codes] = len(self.letters)  # a letter that no known word has
        agree = np.full((len(words), len(self.nothing)), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(agree) for _ in range(3))
        first_half = np.zeros_like(agree)
        for p in range(length):
            at = half // 2 == p
            first_half[at] = agree[at]
            letter = place[:, p]
            here, before, after = self.sets[p + 1, letter], self.sets[p, letter], self.sets[p + 2, letter]
            longer = (longer | agree) & after
            shorter = (shorter & before) | agree
            replaced = (replaced & here) | (agree & ~here)
            agree = agree & here
        same, more, fewer = (self.of_length.get(length + d, self.nothing) for d in (0, 1, -1))
        found = np.where((half == length)[:, None], (replaced & same) | ((longer | agree) & more), shorter & fewer)
        return found & np.where(last[:, None], ~first_half, first_half)


def near_in_cell(cell: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, for each asking word of a cell that has any."""
    word, n = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    half, last = cell["half"].to_numpy(), cell["last"].to_numpy(zero_copy_only=False)
    ranked = sorted({(-n[i], word[i]) for i in np.flatnonzero(cell["known"].to_numpy(zero_copy_only=False))})
    known = [w for _, w in ranked]
    asking = np.flatnonzero(cell["asks"].to_numpy(zero_copy_only=False))
    rows: list[tuple[str, int, str, int]] = []
    if known:
        index = PositionIndex(known)
        lengths = np.fromiter(map(len, word[asking]), np.int64, len(asking))
        for length in np.unique(lengths):
            own = asking[lengths == length]
            for start in range(0, len(own), READ_AT_ONCE):
                part = own[start : start + READ_AT_ONCE]
                found = index.near(word[part].tolist(), half[part], last[part])
                counts = np.bitwise_count(found).sum(axis=1)
                for i in np.flatnonzero(counts):
                    block = int(np.flatnonzero(found[i])[0])
                    bits = int(found[i, block])
                    best = ranked[64 * block + (bits & -bits).bit_length() - 1]
                    rows.append((word[part[i]], int(counts[i]), best[1], -int(best[0])))
    columns = list(zip(*rows)) if rows else [()] * 4
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "form", "form_n"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms of forms(word, form) ends.

    Every round doubles the steps taken.  A form is FORM_RATIO times as
    frequent as its word, so chains are short and never return.
    """
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = durable(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of counts(word, n), words being distinct.

    form is the most frequent near word (of equally frequent ones the first in
    code-point order) if it occurs at least FORM_RATIO times as often, else
    null; root is where following forms ends, the word itself if it has none.
    An empty table gives an empty result.
    """
    words = durable(counts.select("word", "n"))
    found = _cells(words).groupBy("cell").applyInArrow(near_in_cell, FOUND)
    # Most frequent first, then code-point order, in one comparison.
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("form").alias("form")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    enough = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    formed = durable(joined.select("word", "n", "n_near", F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n")))
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a letter first."""
    return spelling_variants(word_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), damage=True))
