"""Fingerprints, quality rules and URL filter against plain Python, on small odd tables."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landkeep.llm.fingerprints import common_anchors, edited_anchors, edited_fingerprints, likeness, repeated_anchors, split_runs, syncmer_anchors
from landkeep.llm.quality_rules import keep_good_quality, with_quality
from landkeep.llm.url_filter import RULES, filter_urls, rule_table

PROSE = "The cat sat on the mat and looked at the rain that fell in the garden by the old wall of the house"
TEXTS = [None, "", " \t\n", "one", PROSE, PROSE, PROSE + ".\n" + PROSE + ".\n" + PROSE, "w " * 5000, "ä🙂\n" * 300, "a | b # c\n" * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 14, text, f"clash {i}") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, range string")


def test_edited_texts_and_fingerprints(docs):
    found = {row["doc_id"]: row for row in edited_fingerprints(docs).collect()}
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, row = texts[doc_id], found[doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + texts[following][:cut]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    prints = [found[order[-1 - i]]["fingerprint"] for i in range(len(TEXTS))]
    assert prints[4] == prints[5] != prints[7]
    assert found[-14 + 7 * 5]["near_next"] == 1  # the next smaller id has the same text


def test_fingerprints_of_an_empty_table_and_of_missing_ids(docs, spark):
    assert edited_fingerprints(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e"), (None, None), (3, PROSE)], "doc_id bigint, text string")
    assert edited_fingerprints(rows).count() == 3


def test_likeness_of_long_texts_and_of_texts_without_spaces(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(2, 9))) for _ in range(6000)]
    long, chinese = " ".join(words), "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(600))
    passage = " ".join(words[:3000] + words[:50] + words[3050:])
    pairs = {
        "passage": (long, passage),
        "moved": (long, " ".join(words[3000:] + words[:3000])),
        "shuffled": (long, " ".join(rng.sample([" ".join(words[i : i + 3]) for i in range(0, 6000, 3)], 2000))),
        "chinese": (chinese, chinese[:400] + chinese[:0:-3]),
        "repeated": (PROSE * 30, PROSE * 20 + long[: len(PROSE) * 10]),
        "short": ("one", "two"),
        "empty": ("", None),
    }
    table = spark.createDataFrame([(k, *v) for k, v in pairs.items()], "name string, a string, b string")
    near = likeness(syncmer_anchors(table.a), syncmer_anchors(table.b)).alias("near")
    found = {row["name"]: row["near"] for row in table.select("name", near).collect()}
    assert 0.97 < found["passage"] < 1 and found["moved"] > 0.97 and found["shuffled"] < 0.5
    assert 0.4 < found["chinese"] < 0.6 and 0.4 < found["repeated"] < 0.6
    assert found["short"] == 0 and found["empty"] == 1


def plain_likeness(left, right):
    """Common anchors in order, counted as often as they occur, of all anchors."""
    if left == right:
        return 1
    ours, theirs = ([h for h in dict.fromkeys(a) if h in set(b)] for a, b in ((left, right), (right, left)))
    if not ours:
        return 0
    links = [set(zip([None, *common], common)) for common in (ours, theirs)]
    counts = Counter(left), Counter(right)
    return len(links[0] & links[1]) / len(ours) * (counts[0] & counts[1]).total() / (counts[0] | counts[1]).total()


def test_likeness_against_plain_python(spark):
    rng = random.Random(5)
    pairs = [[rng.choices(range(rng.choice([1, 3, 40])), k=rng.choice([0, 1, 2, 9, 30])) for _ in range(2)] for _ in range(300)]
    table = spark.createDataFrame([*pairs, ([7] * 100, [7] * 33 + [8])], "a array<bigint>, b array<bigint>")
    made = table.select("*", common_anchors(table.a, table.b).alias("common"), F.sort_array("a").alias("x"), F.sort_array("b").alias("y"))
    repeated = F.array(repeated_anchors(F.col("x")), repeated_anchors(F.col("y")))
    a, b = F.col("a"), F.col("b")
    for row in made.select("a", "b", likeness(a, b).alias("alone"), likeness(a, b, F.col("common"), repeated).alias("prepared")).collect():
        assert row["alone"] == row["prepared"] == pytest.approx(plain_likeness(row["a"], row["b"]))


def test_whole_texts_are_compared_by_compiled_code(docs):
    # Within a lambda Spark interprets these functions, with an object for each anchor.
    plan = edited_fingerprints(docs)._jdf.queryExecution().toString()
    assert re.search(r"array_intersect\(", plan) and not re.search(r"(sort_array|array_(intersect|union|distinct))\(lambda", plan)


def repeated_words(words):
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)})


def test_quality_counts(docs):
    for row in with_quality(docs).collect():
        text, q = row["text"] or "", row["quality"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = repeated_words(words)
        assert (q["n_words"], q["word_chars"]) == (len(words), sum(map(len, words)))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (q["n_dup_lines"], q["n_repeat_words"]) == (len(lines) - len(set(lines)), repeated)
        assert q["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (q["kept"] and q["base_failed"])


def test_only_prose_is_kept(docs):
    assert [row["text"] for row in keep_good_quality(docs).collect()] == [PROSE, PROSE]


URLS = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "https://A.Example.NET/en/1?x#y", "http://example.net/en",
    "http://example.net?u=http://org/fr/", "http://notexample.net/en/", "ftp://www.example.com/de/x", "http://x.org/fr/", "http://x.org//fr/",
    "http://user@host:80/en/\nline", "http://x.org/fr/", "http://..net/a",
]


def expected_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fitting = []
    for verdict, rule in RULES:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)], "page_id int, url string, rule string")
    found = {row["page_id"]: tuple(row)[1:] for row in filter_urls(pages, rule_table(spark)).collect()}
    assert found == {i: expected_verdict(url) for i, url in enumerate(URLS)}
    assert filter_urls(pages, rule_table(spark).limit(0)).where("verdict = 'allow'").count() == len(URLS)


def plain_anchors(text):
    """Runs of twelve bytes whose first, then whose last byte has the lowest rank; eight ranks of 32 byte values."""
    data = (text or "").encode()
    order = sorted(range(256), key=lambda byte: byte * 151 % 256)
    rank = {byte: place // 32 for place, byte in enumerate(order)}
    runs = [data[i : i + 12] for i in range(len(data) - 11)]
    chosen = [r for r in runs if rank[r[0]] == min(map(rank.get, r))] + [r for r in runs if rank[r[-1]] == min(map(rank.get, r))]
    return chosen or [data] * bool(data)


def test_anchors_of_texts_and_of_their_parts(spark):
    rng = random.Random(8)
    parts = [["".join(rng.choices("abc é漢🙂\n", k=rng.choice([0, 1, 5, 11, 12, 40]))) for _ in range(4)] for _ in range(150)]
    table = spark.createDataFrame(parts, "kept string, cut string, added string, rest string")
    rows = table.select("*", edited_anchors(*(table[c] for c in table.columns)).alias("three"), syncmer_anchors(table.kept).alias("one")).collect()
    runs = sorted({run.decode("latin-1") for p in parts for text in (p[0], p[0] + p[1], p[0] + p[2], p[2] + p[3]) for run in plain_anchors(text)})
    hashed = dict(spark.createDataFrame([(r,) for r in runs], "run string").selectExpr("run", "xxhash64(run)").collect())
    expected = lambda text: [hashed[run.decode("latin-1")] for run in plain_anchors(text)]
    for row in rows:
        texts = row["kept"] + row["cut"], row["kept"] + row["added"], row["added"] + row["rest"]
        assert row["three"] == [expected(text) for text in texts] and row["one"] == expected(row["kept"])


def test_anchors_from_runs_found_before(spark):
    rng = random.Random(9)
    parts = [["".join(rng.choices("abc é漢🙂\n", k=rng.choice([0, 1, 5, 11, 12, 40]))) for _ in range(4)] for _ in range(150)]
    table = spark.createDataFrame(parts, "kept string, cut string, added string, rest string")
    texts = [table[c] for c in table.columns]
    following = F.concat("added", "rest")
    # The next text was split at a place of its own, not where the edit ends.
    own, later = split_runs(table.kept, table.cut), split_runs(F.substring(following, 1, 7), F.expr("substring(concat(added, rest), 8)"))
    rows = table.select(edited_anchors(*texts, own, later).alias("reused"), edited_anchors(*texts).alias("searched")).collect()
    assert all(row["reused"] == row["searched"] for row in rows) and any(row["reused"][2] for row in rows)
