"""Operators with work in Python: SimHash groups, BPE, packing, token rows, language, grades and page text."""

import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash

from landkeep.llm import byte_bpe, grading, language, packing, simhash, token_output
from landkeep.llm.components import connected_components
from landkeep.llm.main_text import extract_pages, main_text

ODD_TEXTS = [None, "", " ", "x", "don't  we'll\t\n 12", "日本語🙂" * 40, "ab" * 1500, "a b c d e " * 400, "same text here", "same text here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, "clash") for i, text in enumerate(ODD_TEXTS)] + [(None, "same text here", None, "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, bits string")


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_of_texts():
    for text in ODD_TEXTS + ["The Quick brown fox", "A b"]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_simhash(text or "")


def test_fingerprint_links_find_every_near_pair(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for value in list(bits):  # neighbours at one to five flipped bits
        bits |= {value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 3, 4, 5)}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits bigint")).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(row) for row in found} == near and len(found) == len(near)


def test_near_duplicate_groups(docs):
    found = {row["doc_id"]: row for row in simhash.near_duplicate_groups(docs).collect()}
    assert len(found) == docs.count()
    assert {found[i]["component_id"] for i in (0, 1, 2)} == {0} and found[0]["fingerprint"] == "0" * 16
    assert {found[i]["component_id"] for i in (8, 9, None)} == {8}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    kept = [row["doc_id"] for row in simhash.drop_near_duplicates(docs).collect()]
    assert 8 in kept and 9 not in kept and 1 not in kept


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").where("a <> 19")
    roots = dict(tuple(row) for row in connected_components(links).collect())
    assert roots == {i: 0 if i < 20 else 20 for i in range(41)}


@pytest.fixture(scope="module")
def library():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks(os.path.join(path, byte_bpe.RANK_FILE))
    return ranks, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_the_library(library, monkeypatch):
    ranks, expected = library
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("aeiou tnrsh\n'1é日", k=200)) for _ in range(200)]
    for slice_chars in (1 << 20, 40):
        monkeypatch.setattr(byte_bpe, "SLICE_CHARS", slice_chars)
        codec = byte_bpe.ByteBpe(ranks)
        for text, ids in zip(texts, codec.encode(texts)):
            assert ids.tolist() == expected.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_encoded_documents(docs, library):
    for row in byte_bpe.encode_documents(docs.where("doc_id is not null")).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library[1].encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_token_rows_hold_every_text(docs, library):
    rows = token_output.packed_token_rows(docs.where("doc_id is not null"), row_tokens=64).collect()
    parts = {}
    for row in rows:
        ids, ends = np.frombuffer(row["ids"], "<u2"), row["cumulative_lengths"]
        assert len(ids) == 64 and ends[-1] == row["n_tokens"] and row["position_resets"] == ends[:-1]
        for k, doc_id in enumerate(row["doc_ids"]):
            parts.setdefault(doc_id, []).append((row["doc_offsets"][k], ids[ends[k] : ends[k + 1]].tolist()))
    texts = {i: library[1].decode([t for _, part in sorted(found) for t in part]) for i, found in parts.items()}
    assert texts == {i: text or "" for i, text in enumerate(ODD_TEXTS)}
    assert len({row["row_id"] for row in rows}) == len(rows)


def test_segment_tree_takes_the_tightest_row():
    rng, tree, rows = random.Random(1), token_output.FreeRows(50), {}
    for row in range(300):
        need = rng.randint(0, 50)
        best = min((free for free in rows.values() if free >= need), default=None)
        taken = tree.take(need)
        assert (taken and taken[1]) == best
        if taken:
            del rows[taken[0]]
        rows[row] = rng.randint(0, 50)
        tree.add(row, rows[row])


def test_packing_is_whole_and_within_capacity():
    lengths = np.array([0, 5, 5, 64, 65, 200, 1, 30, 31, 0, 16] * 20)
    text, start, size, bins, capacity, offset = packing.pack(lengths, (16, 32, 64))
    assert (np.bincount(text, size, len(lengths)) == lengths).all()
    for b in set(bins.tolist()):
        own = bins == b
        assert size[own].sum() <= capacity[own][0] == min(c for c in (16, 32, 64) if c >= size[own].sum())
        order = np.lexsort((size[own], offset[own]))
        assert (np.cumsum(size[own][order])[:-1] == offset[own][order][1:]).all()


def test_packed_documents(docs):
    from pyspark.sql import functions as F

    rows = packing.pack_documents(docs, F.octet_length("text")).collect()
    assert len(rows) == docs.count() and packing.pack_documents(docs.limit(0), F.lit(1)).count() == 0


SENTENCES = {
    "en": "the rain falls on the green hills and the river runs through the quiet town where people walk home ",
    "de": "der regen fällt auf die grünen hügel und der fluss fließt durch die stille stadt nach hause zurück ",
}


def test_language_of_new_text_by_cross_parsing(spark):
    rows = [(i, SENTENCES[lang] * 3, lang) for i, lang in enumerate(["en", "de"] * 10)] + [(90, None, "en"), (91, "123 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_from(docs)
    found = language.identify(["The hills where the people walk", "die hügel und die stadt", None, "12 !", "Ω" * 50], model)
    assert [f[0] for f in found[:4]] == ["en", "de", "und", "und"]
    assert found[4][2] < language.MIN_PHRASE_CHARS and all(0 <= f[1] <= 1 for f in found)
    assert sorted(r["doc_id"] for r in language.keep_known_languages(docs).collect()) == list(range(20))
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_grades_are_learned_in_order(spark):
    # Made-up texts: filler words stand for good writing, "grr" and "%%" for abuse and junk.
    rng = random.Random(2)
    words = ["river", "stone", "light", "garden", "window", "morning"]
    rows = [(i, " ".join(rng.choices(words, k=30) + ["grr grr"] * (i % 3 == 0) + ["%% %%% %%"] * (i % 2 == 0)), i % 2, int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows + [(900, None, 1, None), (901, "", 1, 0)], "doc_id bigint, text string, quality int, toxic int")
    held_out = table.where("doc_id >= 300")
    graded = grading.grade_documents(held_out.union(table.where("doc_id < 300")), table.where("doc_id < 300").select("doc_id", "quality", "toxic"))
    found = {row["doc_id"]: row for row in graded.collect()}
    right = [found[i]["selected"] == (quality == 1 and toxic == 0) for i, _, quality, toxic in rows[300:]]
    assert len(found) == 402 and np.mean(right) > 0.95
    empty = grading.grade_documents(table.limit(3), table.limit(0))
    assert empty.count() == 3


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>
<div class="content"><h1>Title</h1><p>One,  two &amp; three,<br>four.<p>Five <b>six</b>.<div class="ad-box">Buy</div>
<ul><li>a<li>b</ul><script>if (a<b) "</p>"</script><section id="comments"><p>So nice, really, very nice</p></section></div>
<aside>More, more, more</aside><form>Name</form><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    assert main_text(PAGE) == "Title\nOne, two & three, four.\nFive six.\na\nb"
    odd = [None, "", "<", "<p", "plain &lt; text", "</p></div>end", "<div>" * 3000 + "deep", "<div " * 3000, "<!-- x", PAGE]
    pages = spark.createDataFrame([(i, None, html, 1) for i, html in enumerate(odd)], "page_id int, url string, html string, n_chars int")
    found = {row["page_id"]: row for row in extract_pages(pages).collect()}
    assert len(found) == len(odd) and [found[i]["text"] for i in (0, 1, 4, 5, 6)] == ["", "", "plain < text", "end", "deep"]
    assert all(row["n_chars"] == len(row["text"]) for row in found.values())


def test_main_text_keeps_all_parts_of_a_nested_article():
    long = "<p>" + "Rain fell, and fell, on the town, the hill, the river, " * 9 + "</p>"
    links = "<div><a href=/1>Another story</a> <a href=/2>One more</a></div>"
    parts = f"<div class=entry-header><h1><a href=/>Title</a></h1></div><div>Lead.</div><section>{long * 10}</section>{links}<section><p>Short end.</p></section>"
    for page in (f"<article>{parts}</article><div>Shop</div>", f"<main><header>Top</header><div>{parts}</div></main>", f"<div>{parts}</div>".replace("entry-header", "top")):
        lines = main_text(f"<body><nav>Home</nav>{page}<footer>us</footer></body>").split("\n")
        assert [line for line in lines if not line.startswith("Rain") and line != "Top"] == ["Title", "Lead.", "Short end."]
        assert len(lines) == 13 + ("<main>" in page)


def phrases_of(text, sample):
    """Longest matches with the sample, one after the other."""
    count, phrase = 1, ""
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            count, phrase = count + 1, letter if letter in sample else ""
    return count


def test_phrase_counts_equal_a_plain_search():
    rng = random.Random(9)
    samples = {lang: ["".join(rng.choices(letters, k=400))] for lang, letters in (("a", "abc "), ("b", "bcd "), ("c", "aé "))}
    model = language.train(samples)
    for _ in range(30):
        text = "".join(rng.choices("abcdé ", k=rng.randint(1, 300)))
        codes = language._classify(text, model.classes, model.second)
        spaced = " ".join(text.split()) + " " * text.endswith(" ")
        known = [" ".join((samples[lang][0] + " ").split()) + " " for lang in model.languages]
        assert language._phrases([codes], model)[0].tolist() == [phrases_of(spaced, sample) for sample in known]


def test_languages_with_thousands_of_letters():
    # Made-up words of letters from each script.
    rng = random.Random(4)
    scripts = {"en": (97, 122), "ja": (0x3041, 0x3096), "ko": (0xAC00, 0xC000), "zh": (0x4E00, 0x6000)}
    words = {lang: ["".join(chr(rng.randint(*span)) for _ in range(2)) for _ in range(3000)] for lang, span in scripts.items()}
    write = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    model = language.train({lang: [write(lang, 9000)] for lang in scripts})
    assert model.second is not None and model.width <= 256
    found = language.identify([write(lang, 30) for lang in scripts for _ in range(50)], model)
    assert [f[0] for f in found] == [lang for lang in scripts for _ in range(50)]


def test_main_text_keeps_the_whole_article():
    body = "<p>Rain fell, and fell, on the town, the hill, the river.</p>" * 5
    rain = ["Rain fell, and fell, on the town, the hill, the river."] * 5
    article = f"<h1>Title</h1><div class=byline>By A</div>{body}<section id=social-history>Past</section><div id=search-and-rescue>Help</div><p><a href=/>Source</a></p><p class=disclaimer>No advice</p>"
    expected = ["Title", "By A", *rain, "Past", "Help", "Source", "No advice"]
    for page in (f"<article>{article}</article>", f"<form id=form1 action=/><input><article>{article}</article></form>", f"<article><section>{article}</section></article>"):
        assert main_text(f"<body>{page}</body>").split("\n") == expected
    assert main_text(f"<article>{body}<form><label>Name</label></form></article>").split("\n") == rain


def test_the_score_finds_the_article_of_a_page_without_one():
    body = "<p>Rain fell, and fell, on the town, the hill, the river.</p>" * 5
    page = f"<body><div>Site name</div><div><h1>Title</h1>{body}</div><div>Copyright 2020</div></body>"
    lines = main_text(page).split("\n")
    assert lines[0] == "Title" and len(lines) == 6


def test_one_row_of_each_group_stays(spark):
    # Two different texts under one id; only one of them is a copy.
    rows = [(1, "the first text of all"), (2, "the first text of all"), (2, "quite another story here"), (None, "a text without id"), (None, "a text without id"), (3, "a text without id")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, row_hash string")
    kept = [tuple(row)[:2] for row in simhash.drop_near_duplicates(table).collect()]
    assert sorted(kept) == [(1, "the first text of all"), (2, "quite another story here"), (3, "a text without id")]


def plain_packing(lengths, capacities):
    """Bin and capacity of each piece by looking through all open bins, longest pieces first."""
    cost, largest = packing.sequence_cost, max(capacities)
    pieces = [min(largest, n - at) for n in lengths for at in range(0, max(n, 1), largest)]
    bins, placed, left = [], {}, sum(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i]):
        need = pieces[i]
        fitting = [(free, b) for b, (free, _) in enumerate(bins) if free >= max(1, need)]
        if not fitting:
            size = min((c for c in capacities if c >= need), key=lambda c: (cost(c) / max(1, min(c, left)), c))
            fitting, bins = [(size, len(bins))], [*bins, (size, 0)]
        free, chosen = min(fitting)
        bins[chosen], placed[i], left = (free - need, bins[chosen][1] + need), chosen, left - need
    return [(placed[i], min(c for c in capacities if c >= bins[placed[i]][1])) for i in range(len(pieces))]


def test_packing_equals_a_plain_search():
    rng = random.Random(6)
    for capacities in ((16, 32, 64), (2048, 4096, 32768), (10,)):
        for count in (0, 1, 7, 150):
            lengths = [rng.choice([0, 1, rng.randint(0, 3 * max(capacities)), rng.randint(0, min(capacities))]) for _ in range(count)]
            _, _, _, bins, capacity, _ = packing.pack(np.array(lengths, np.int64), capacities)
            assert list(zip(bins.tolist(), capacity.tolist())) == plain_packing(lengths, capacities)


def test_features_are_the_hashes_of_all_byte_runs():
    for text in ["", "a", "The Rain", "日本 é🙂", "ab" * 500]:
        data = f" {text.lower()} ".encode().ljust(grading.RUN_BYTES)
        expected = set()
        for i in range(len(data) - grading.RUN_BYTES + 1):
            mixed = 0
            for byte in data[i : i + grading.RUN_BYTES]:
                mixed = (mixed * 0x01000193 + byte) % (1 << 32)
            expected.add((mixed * 0x9E3779B1) % (1 << 32) >> (32 - grading.HASH_BITS))
        assert grading.features(text).tolist() == sorted(expected)


def test_grade_probabilities_equal_the_observed_shares():
    # Two kinds of text whose grades follow the model: thresholds -1 and 1, scores -1 and 1.
    kinds, texts, grades, shares = {"wwwww": -1, "ooooo": 1}, [], [], []
    for text, score in kinds.items():
        at_most = [1 / (1 + np.exp(score - threshold)) for threshold in (-1, 1)]
        counts = np.diff(np.rint(2000 * np.array([0, *at_most, 1]))).astype(int)
        texts, grades = texts + [text] * 2000, grades + np.repeat([0, 1, 2], counts).tolist()
        shares.append([*at_most, 1])
    model = grading.train(texts, grades)
    found = model.at_most(model.score([model.weigh(grading.features(text)) for text in kinds]))
    assert np.abs(found - shares).max() < 0.05
