"""License scan against a plain search through all blocks of words."""

import math
import random
import re

from landkeep.llm.licenses import STEP, TEMPLATES, matching_blocks, scan_licenses

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = [
    None, "", "...", "MIT License", "mit\nLICENSE mit-license; CC BY-NC 4.0", "commit license", "license mit", "ÄMIT license É",
    "Apache License, Apache License. GNU General Public License", "GNU General Public Apache License", NOTICE, NOTICE.replace("any", "each"),
    "word " * 15 + "cc by " + "word " * 13 + "cc by", "İmit license K mit license", "cc by " * 3000, NOTICE,
]


def plain_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected_scan(text):
    words, places, base, labels, score = plain_words(text), [], set(), set(), 0
    for template in TEMPLATES:
        wanted = template.words.split()
        if template.phrase:
            own = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
            places += own
            base |= {template.label} if own else set()
            score = max(score, bool(own))
        for start in range(0, 0 if template.phrase else len(words), STEP):
            shared = len(set(words[start : start + 2 * STEP]) & set(wanted))
            if shared >= math.ceil(0.8 * len(set(wanted))):
                labels.add(template.label)
                score = max(score, shared / len(set(wanted)))
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def test_scan_equals_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = sorted({word for t in TEMPLATES for word in t.words.split()}) + ["word"] * 40
    texts = TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(80)]
    for template in TEMPLATES * 3:  # notices with a word changed or left out, somewhere in a text
        words = template.words.split()
        words[rng.randrange(len(words))] = rng.choice(["", "word", "other"])
        texts.append("word " * rng.randint(0, 40) + " ".join(words) + " word" * rng.randint(0, 40))
    rows = [(i // 2 if i < 10 else i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "mit license", "clash", 1)] * 3
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label string, start int")
    found = [tuple(row) for row in scan_licenses(table).collect()]
    assert sorted(map(repr, found)) == sorted(repr((row[0], *expected_scan(row[1])[:-1], float(expected_scan(row[1])[-1]))) for row in rows)
    assert sum(row[6] != "" for row in found) > 30


def test_every_character_between_words(spark):
    borders = [*map(chr, range(0x100)), "\u2028", "\ud7ff", "\ue000", "\uffff", "🙂", "\U0010ffff"]
    rows = [(i, f"mit{c}license{c}{c}MIT") for i, c in enumerate(borders)]
    found = dict(scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "n_words").collect())
    assert found == {i: len(plain_words(text)) for i, text in rows} and set(found.values()) == {1, 3}


def test_blocks_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, "word " * 40 + NOTICE)], "doc_id bigint, text string")
    blocks = {(row["start"], row["label"]) for row in matching_blocks(table).collect()}
    assert blocks == {(32, "mit")}
    assert scan_licenses(table.limit(0)).count() == 0
