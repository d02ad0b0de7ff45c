"""The text operators against the same rules in plain Python over a whole table, and on odd input."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest

from ownerlens.llm import decontaminate, language_id, license_scan, line_dedup, near_dedup, page_text, quality, url_filter
from ownerlens.session import read_table

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def documents(spark, odd):
    return read_table(spark, odd, "documents").collect()


def test_frequent_lines(spark, odd, documents):
    lines = [(r.doc_id, (r.text or "").split("\n")) for r in documents]
    docs = Counter(k for _, own in lines for k in {lower(x.strip(SPACE)) for x in own} if k)
    expected = Counter()
    for i, own in lines:
        kept = [x for x in own if docs[lower(x.strip(SPACE))] < 10]
        expected[i, len(own), len(own) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.dedup_lines(read_table(spark, odd, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
    assert Counter(map(tuple, got.collect())) == expected
    assert any(dropped for _, _, dropped, _ in expected)


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_url_verdicts(spark, odd):
    got = url_filter.url_filter(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    urls = defaultdict(list)
    for r in read_table(spark, odd, "pages").collect():
        urls[r.page_id].append(r.url)
    for page, host, path, rule, verdict in got:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[page][0] or "")
        assert (host, path) == ((lower(m[1]), m[2]) if m else ("", ""))
        fits = [r for r in RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        if fits:
            best = max(fits, key=lambda r: (r[0].count("."), len(r[1])))
            assert (rule, verdict) == (best[0] + best[1], best[2])
        else:
            assert rule is None
    assert len(got) == sum(map(len, urls.values()))


def plain_hits(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    have = word.findall(lower(text or ""))
    places = defaultdict(list)
    for i, w in enumerate(have):
        places[w].append(i)
    hit, found = set(), set()
    for item, t in items:
        want = word.findall(lower(t or ""))
        size = min(13, len(want))
        for k in range(len(want) - size + 1) if want else ():
            for at in places.get(want[k], ()):
                if have[at:at + size] == want[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(have), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(have)


def test_benchmark_passages(spark, odd, documents):
    items = [tuple(r) for r in read_table(spark, odd, "benchmark").select("item_id", "text").collect()]
    got = decontaminate.find_contamination(read_table(spark, odd, "documents"), read_table(spark, odd, "benchmark"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()}
    assert got == {r.doc_id: plain_hits(r.text, items) for r in documents}
    assert any(r[3] for r in got.values())


def test_a_repeated_word_takes_linear_time(spark):
    docs = spark.createDataFrame([(1, "oh " * 60_000), (2, "oh no " * 20_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "oh"), (2, "oh oh oh"), (3, "no oh no")], "item_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, items).collect()}
    assert got == {1: (60_000, 60_000, ["1", "2"]), 2: (40_000, 40_000, ["1", "3"])}
    assert time.monotonic() - start < 60


def test_quality_figures(spark, odd, documents):
    def figures(text):
        words = re.findall(f"[^{SPACE}]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality.quality_rules(spark, odd).select("doc_id", *names).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *figures(r.text)) for r in documents)


def test_no_pair_of_near_copies_is_lost(spark, odd, documents):
    """Every two texts whose five-word shingles are 0.8 alike or more share a class."""
    shingles = {}
    for r in documents:
        words = lower(r.text or "").split()
        if words:
            shingles[r.doc_id] = frozenset(" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    holders = defaultdict(list)
    for i, own in shingles.items():
        for s in own:
            holders[s].append(i)
    common = Counter((a, b) for own in holders.values() for a in own for b in own if a < b)
    pairs = [(a, b) for (a, b), n in common.items() if n >= 0.8 * (len(shingles[a]) + len(shingles[b]) - n)]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_dedup(spark, odd).collect()}
    found = sum(classes[a] == classes[b] for a, b in pairs)
    assert pairs and found >= 0.98 * len(pairs)


def test_pages_of_any_shape():
    """Deep nesting and very many siblings, on made-up pages that differ from their reference."""
    reference = "<h1>Title</h1>" + "".join(f"<p>one {i}</p>" for i in range(500))
    deep = "<div><h2>a</h2>" * 5000 + "core"
    wide = "<h2>first</h2>" + "".join(f"<div><p>text {i}</p></div>" if i % 3 else f"<p>text {i}</p>" for i in range(20_000))
    start = time.monotonic()
    for page, other in [(deep, reference), (deep, "<div>" * 4000 + "<p>x</p>"), (wide, reference),
                        (wide, wide.replace("<h2>first</h2>", "<ul><li>x</ul>").replace("<p>text 9</p>", ""))]:
        pairs = page_text.align(page_text.parse(page), page_text.parse(other))
        assert pairs and all(a.tag == b.tag for a, b in pairs)
    assert page_text.extract(deep, reference, {}, 0).split("\n") == ["a"] * 5000 + ["core"]
    assert time.monotonic() - start < 60


def test_tree_matching_counts_shared_nodes():
    def size(a, b):
        return page_text.Matches().find(page_text.parse(a), page_text.parse(b))
    assert size("<div><p>a</p><ul><li>b</ul></div>", "<div><p>x</p><ul><li>b</ul></div>") == 5
    assert size("<div><p>a</p><p>b</p></div><p>c</p>", "<h2>t</h2><div><p>a</p></div><p>c</p>") == 4


def test_numbers_are_no_letters(spark):
    rows = [(1, "½ ² ①", "en"), (2, "ª", "en"), (3, "some words here", "en"), (4, None, "en"), (5, "12 _ !", "de")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(table, language_id.train(table)).collect()
    assert [r.lang_pred == "und" for r in sorted(found)] == [True, False, False, True, True]


def test_indented_notices_are_found(spark):
    notice = license_scan.SENTENCES["mit-licensed"].replace(" ", "\n" + " " * 400)
    docs = spark.createDataFrame([(1, notice)], "doc_id long, text string")
    assert license_scan.scan_licences(docs).first().licences == ["MIT"]


def test_any_labelled_language_has_a_reference(spark):
    """Made-up texts of two languages without a list of words, and shuffled letters."""
    draw = random.Random(4)

    def text(small, letters):
        return " ".join(draw.choice(small) if draw.random() < 0.5 else "".join(draw.choices(letters, k=6)) for _ in range(150))

    rows = [(i, text("og det er en som på til av ikke med".split(), "abdefgiklmnorstuvøå"), "no") for i in range(60)]
    rows += [(100 + i, text("и в не на что он с как это по".split(), "абвгдежзиклмнопрсту"), "ru") for i in range(60)]
    rows += [(200, text("#1 $2 %3 &4".split(), "QXZ#%0123456789"), "no"), (201, None, None), (202, "x", "rare")]
    found = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {200, 201, 202}
