"""Spelling variants against a plain comparison of all word pairs."""

import random
import zlib
from collections import Counter

import pytest

from landkeep.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(counts):
    found, forms = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_letter_apart(word, other)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form and counts[form] >= 5 * n:
            forms[word] = form
        found[word] = len(near)
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, found[word], counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("cell_letters", [1 << 14, 60])  # the second spreads every half over several cells
def test_variants_of_dense_words(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling, "CELL_LETTERS", cell_letters)
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(250)} | {"x" * 400, "x" * 399 + "y", "x" * 401, "z🙂z", "zz"}
    counts = {word: rng.choice([5, 5, 6, 30, 40, 200, 1000]) for word in sorted(words)}
    table = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string")
    found = spelling.spelling_variants(table).collect()
    assert {tuple(row) for row in found} == expected_variants(counts) and len(found) == len(counts)


def test_words_of_documents(spark):
    # Made-up text: one long word in many documents, so that some occurrences lose a letter.
    rows = [(i, f"Straßen STRAßEN, don't Élan{i % 2}élanvital Überall! ab", "clash") for i in range(900)]
    rows += [(None, "Überall", "clash"), (None, None, "clash"), (1000, "", "clash"), (1000, "q" * 50_000, "clash")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
    expected = Counter()
    for doc_id, text, _ in rows:
        for run in "".join(c if c.isalpha() else " " for c in text or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if checksum % 199 == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1 :]
            expected[run] += len(run) >= 6
    found = dict(tuple(row) for row in spelling.word_counts(table, damage=True).collect())
    assert found == {word: n for word, n in expected.items() if n >= 5}
    assert spelling.word_counts(table).where("word = 'straßen'").first()["n"] == 1800
    assert spelling.spelling_variants(spelling.word_counts(table.limit(0))).count() == 0
