"""Language identification by cross-parsing: how few phrases of known text does a text need?

For each language a suffix automaton holds all substrings of a labelled
sample.  Reading a text through it, a phrase goes on while the automaton
follows and a new one starts where it fails.  Text in the sample's language
matches longer, so it needs the fewest phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.columns import free_name

UNKNOWN = "und"
#: Labelled text that one language is learned from: rows at most, and letters and spaces at most.
SAMPLE_ROWS = 64
SAMPLE_CHARS = 1 << 15
#: Texts are parsed side by side in parts of this many characters, so many characters at a time.
PART_CHARS = 512
BATCH_CHARS = 1 << 21
#: A text whose phrases are shorter than this on average is in none of the languages.
MIN_PHRASE_CHARS = 2.0
HELD_OUT_FOLDS = 5

SPACE, OTHER_LETTER, FIRST_LETTER = 0, 1, 2
#: Symbols for letters.  If the samples have more letters, the most frequent SHORT_LETTERS keep one symbol each and
#: all others are written as two, of PAIR_SYMBOLS first and as many second ones.
MAX_SYMBOLS = 252
SHORT_LETTERS = 64
PAIR_SYMBOLS = 94


@dataclass
class LanguageModel:
    """Automata of all languages in one transition table.

    A cell holds twice the next state's row offset, plus one where a phrase
    ended.  The last class of a row pads short parts and changes nothing.
    """

    languages: list[str]
    classes: np.ndarray
    second: np.ndarray | None
    table: np.ndarray
    roots: np.ndarray
    bits_per_phrase: np.ndarray
    width: int


def _suffix_automaton(sample: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the sample's substrings."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state != -1:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:  # keep a shorter copy for the suffixes that end here
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


def _classify(text: str, classes: np.ndarray, second: np.ndarray | None) -> np.ndarray:
    """Symbols of a text's letters; anything between letters becomes one space."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = classes[points]
    if second is not None:
        pairs = np.stack([codes, second[points]], axis=1)
        codes = pairs[(pairs[:, 1:] != SPACE) | np.array([True, False])]
    space = codes == SPACE
    return codes[~(space & np.concatenate([[True], space[:-1]]))] if len(codes) else codes


def _letter_symbols(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray | None, int]:
    """First symbol of every code point, second one where letters need two, and the number of symbols."""
    counts = Counter(c for t in texts for c in t.lower() if c.isalpha())
    letters = sorted(counts, key=lambda c: (-counts[c], c))
    paired = len(letters) > MAX_SYMBOLS
    classes = np.fromiter((OTHER_LETTER if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint8, 0x110000)
    second = np.zeros(0x110000, np.uint8) if paired else None
    for i, letter in enumerate(letters):
        for form in {letter, letter.upper()}:
            if len(form) != 1:
                continue
            if not paired or i < SHORT_LETTERS:
                classes[ord(form)] = FIRST_LETTER + i
            else:
                high, low = divmod((i - SHORT_LETTERS) % PAIR_SYMBOLS**2, PAIR_SYMBOLS)
                classes[ord(form)] = FIRST_LETTER + SHORT_LETTERS + high
                second[ord(form)] = FIRST_LETTER + SHORT_LETTERS + PAIR_SYMBOLS + low
    return classes, second, SHORT_LETTERS + 2 * PAIR_SYMBOLS if paired else len(letters)


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from labelled texts by language; texts beyond SAMPLE_CHARS are left out of it."""
    languages = sorted(samples)
    classes, second, n_symbols = _letter_symbols(t for texts in samples.values() for t in texts)
    width = FIRST_LETTER + n_symbols + 1
    tables, roots, bits, offset = [], [], [], 0
    for language in languages:
        sample = np.concatenate([_classify(t + " ", classes, second) for t in samples[language]])[:SAMPLE_CHARS]
        moves = _suffix_automaton(sample.tolist())
        start = np.array([offset + width * moves[0].get(c, 0) for c in range(width)])
        table = np.tile(2 * start + 1, (len(moves), 1))
        for state, known in enumerate(moves):
            for symbol, target in known.items():
                table[state, symbol] = 2 * (offset + width * target)
        table[:, -1] = 2 * (offset + width * np.arange(len(moves)))
        tables.append(table.astype(np.int32 if table.max() < 1 << 31 else np.int64))
        roots.append(offset)
        bits.append(np.log2(max(2, len(sample))))
        offset += table.size
    flat = np.concatenate([t.ravel() for t in tables]) if tables else np.empty(0, np.int32)
    return LanguageModel(languages, classes, second, flat, np.array(roots, np.int64), np.array(bits), width)


def _phrases(codes: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language."""
    padding = model.width - 1
    counts = [-(-len(c) // PART_CHARS) for c in codes]
    parts = np.full((sum(counts), PART_CHARS), padding, np.uint8)
    at = 0
    for c, n in zip(codes, counts):
        parts[at : at + n].reshape(-1)[: len(c)] = c
        at += n
    order = np.ascontiguousarray(parts.T)
    state = np.repeat(model.roots[:, None], len(parts), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for column in order:
        step = model.table[state + column]
        phrases += step & 1
        state = step >> 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([np.zeros((len(model.roots), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
    return (total[:, ends[1:]] - total[:, ends[:-1]]).T


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, float]]:
    """(language, score, mean phrase length) of each text.

    The score compares the best language with the next: one half if they tie,
    towards one the fewer phrases the best needs.  Texts that are null or have
    no letters are UNKNOWN with score 0, and so is every text if nothing was
    learned.  Of equal languages the first by name is taken.
    """
    out = [(UNKNOWN, 0.0, 0.0)] * len(texts)
    batch: list[tuple[int, np.ndarray]] = []
    chars = 0
    for i, text in enumerate(texts):
        codes = _classify(text or "", model.classes, model.second)
        if model.languages and (codes != SPACE).any():
            batch.append((i, codes))
            chars += len(codes)
        if batch and (chars >= BATCH_CHARS or i == len(texts) - 1):
            _judge(batch, model, out)
            batch, chars = [], 0
    if batch:
        _judge(batch, model, out)
    return out


def _judge(batch: list[tuple[int, np.ndarray]], model: LanguageModel, out: list[tuple[str, float, float]]) -> None:
    phrases = _phrases([codes for _, codes in batch], model)
    bits = phrases * model.bits_per_phrase
    best = bits.argmin(axis=1)
    ranked = np.sort(bits, axis=1)
    for k, (i, codes) in enumerate(batch):
        score = ranked[k, 1] / (ranked[k, 0] + ranked[k, 1]) if len(model.languages) > 1 else 1.0
        out[i] = (model.languages[best[k]], float(score), len(codes) / float(phrases[k, best[k]]))


def labelled_samples(docs: DataFrame) -> dict[str, list[str]]:
    """Up to SAMPLE_ROWS texts for each language of docs(doc_id, text, lang), picked by a hash of the id.

    Languages are counted first, so that about as many rows as needed are
    drawn where they lie, however many there are.
    """
    named = docs.where(F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in named.groupBy("lang").count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, 2 * SAMPLE_ROWS / n) * (1 << 30)))))
    drawn = named.where(draw < share[F.col("lang")]).select("lang", draw.alias("draw"), F.substring(F.col("text").cast("string"), 1, 4 * SAMPLE_CHARS).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.where(F.col("text") != "").collect(), key=lambda r: (r["draw"], r["text"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: texts[:SAMPLE_ROWS] for lang, texts in samples.items()}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of lang, score and phrase_chars for a text column."""
    fields = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<lang string, score double, phrase_chars double>")
    def detect(texts: pa.Array) -> pa.Array:
        found = identify(texts.to_pylist(), LanguageModel(**fields.value))
        lang, score, phrase = zip(*found) if found else ((), (), ())
        columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(phrase, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "phrase_chars"])

    return detect(text.cast("string"))


def learn_from(docs: DataFrame) -> LanguageModel:
    """The model of the labelled documents that are not held out."""
    return train(labelled_samples(docs.where(~held_out(F.col("doc_id")))))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of docs(doc_id, text, lang, ...) whose text is in one of the languages it is labelled with.

    Texts without letters go, and so do texts that no language matches in
    phrases of MIN_PHRASE_CHARS.  If nothing is labelled, any text with a
    letter stays.
    """
    model = learn_from(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = free_name(docs, "found")
    marked = docs.withColumn(found, language_of(F.col("text"), model, docs.sparkSession))
    return marked.where(F.col(found)["phrase_chars"] >= MIN_PHRASE_CHARS).drop(found)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", language_of(F.col("text"), learn_from(docs), spark).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.phrase_chars").alias("phrase_chars"),
    )
