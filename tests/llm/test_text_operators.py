"""Text operators on small rows made up for these tests, odd rows included."""

import os
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ownerlens.llm import (common, decontaminate, language_id, language_model, license_scan, line_dedup,
                           near_dedup, page_text, quality, token_ids, url_filter)
from ownerlens.session import checkpoint_root

WORDS = "amber bolt cedar dune ember fjord grove heath inlet jetty knoll ledge marsh notch orbit pier".split()


def prose(seed: int, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{WORDS[b]}" for a, b in r.integers(0, 16, (n, 2)))


def docs(spark, texts, extra="x"):
    """Rows with a clashing extra column."""
    return spark.createDataFrame([(i, t, extra) for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


ODD = [None, "", " ", "\n\n", "a", "é " * 30, "same line\nsame line", "same line\nsame line"]


def test_word_hashes_equal_words():
    texts = ["The the THE x", "", "  x\n\tthe ", "é É"]
    ((_, raw, offs),) = common.blocks(pa.record_batch({"text": texts}))
    hashes, counts = common.words(raw, offs)
    assert counts.tolist() == [4, 0, 2, 2]
    assert len(set(hashes.tolist())) == 4 and hashes[0] == hashes[1] == hashes[2] == hashes[5]


def test_frequent_lines_go(spark):
    texts = [f"Keep {i}\n  BANNER  \nend {i}" for i in range(6)] + ["banner\nbanner", "rare\nrare", *ODD]
    out = {r.doc_id: r for r in line_dedup.dedup_lines(docs(spark, texts), min_docs=7).collect()}
    assert len(out) == len(texts)
    assert out[0].text == "Keep 0\nend 0" and (out[0].n_lines, out[0].n_dropped) == (3, 1)
    assert out[6].text == "" and out[6].n_dropped == 2
    assert out[7].text == "rare\nrare"
    assert out[8].text == "" and out[8].n_lines == 1


def test_runs_are_compacted_and_keep_their_counts(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), min_docs=5, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([("often",), ("often",)], "text string"))
    assert runs.frequent().count() == 1
    assert max(level for level, _ in runs.runs) >= 1


def test_longest_url_rule_wins(spark):
    urls = ["https://WWW.Example.org/es/1", "http://a.org/x?y", "http://example.org/en/12", "http://org",
            "http://notexample.org/es/", None, "no url", "ftp://b.com/de/#f"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    out = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows).orderBy("page_id").collect()]
    assert out[0] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert [o[2] for o in out[1:]] == ["org/", "example.org/en/1", None, "org/", None, None, "com/de/"]
    assert out[5][:2] == ("", "")


def test_benchmark_passages_are_found(spark):
    item = prose(1, 20)
    words = item.split()
    texts = [prose(2, 30) + " " + item.upper() + ", " + prose(3, 9), " ".join(words[:13]), " ".join(words[:12]),
             prose(4, 500) + " " + item, "tiny", *ODD]
    bench = spark.createDataFrame([(7, item), (8, "tiny"), (9, None), (7, item)], "item_id long, text string")
    out = {r.doc_id: r for r in decontaminate.find_contamination(docs(spark, texts), bench).collect()}
    assert [(out[i].n_words, out[i].n_hit, out[i].items, out[i].contaminated) for i in range(5)] == [
        (59, 20, ["7"], True), (13, 13, ["7"], True), (12, 0, [], False), (520, 20, ["7"], False), (1, 1, ["8"], True)]
    assert out[5].n_words == 0 and not out[5].contaminated and len(out) == len(texts)
    near = " ".join([*words[:6], "extra", *words[6:]])
    assert decontaminate.proximity_matches(docs(spark, [near]), bench).count() > 0


def test_quality_figures_and_verdicts(spark):
    small = "the of and to a in is that it for".split()
    texts = [". ".join(f"{a.title()} {small[(i * 7 + k) % 10]} {small[(i * 3 + k) % 10]}"
                       for i, a in enumerate(prose(k, 60).split())) for k in range(12)]
    shout = " ".join(f"{w.upper()}!!" for w in prose(99, 200).split())
    rows = docs(spark, [*texts, shout, "a b c a b c", *ODD]).selectExpr("*", "'en' AS lang")
    out = {r.doc_id: r for r in quality.judged(rows).collect()}
    assert len(out) == len(texts) + 2 + len(ODD)
    assert all(out[i].kept for i in range(12))
    assert not out[12].base_failed and not out[12].kept
    assert (out[13].n_words, out[13].n_repeat_words, out[13].word_chars, out[13].base_failed) == (6, 6, 6, True)
    assert out[14].n_words == 0 and out[20].n_dup_lines == 1


def test_ids_equal_the_library_and_decode(spark):
    path = token_ids.tokenizer_file(os.environ["TOKENIZER_DIR"])
    passage = prose(5, 300)
    texts = [passage, "x " + passage, "a  b\n\n c<|endoftext|> d", "日本語 " * 50, "a" * 999, *ODD]
    out = token_ids.decode(token_ids.encode(docs(spark, texts), path), path).orderBy("doc_id").collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    for r, t in zip(out, texts, strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(t or "", add_special_tokens=False).ids
        assert r.decoded == (t or "")


def test_near_copies_share_a_class(spark):
    base = prose(6, 200).split()
    edit = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(edit), " ".join(base), prose(7, 200), *ODD]
    out = {r.doc_id: r for r in near_dedup.near_duplicates(docs(spark, texts)).collect()}
    assert [out[i].class_id for i in range(4)] == [0, 0, 0, 3] and out[1].class_size == 3
    assert [out[i].is_first for i in range(4)] == [True, False, False, True]
    assert out[4].class_id == out[5].class_id == 4 and out[6].class_id == 6
    twice = docs(spark, texts).union(docs(spark, texts))
    assert near_dedup.keep_first(twice).count() == len({r.class_id for r in out.values()})


def test_near_copies_within_a_family_of_one_template(spark):
    """Texts of a family are 0.68 alike; some have a twin that is 0.8 alike."""
    template, texts = prose(8, 1700), []
    for i in range(600):
        own = prose(1000 + i, 400).split()
        texts.append(" ".join([template, *own]))
        if i % 6 == 0:
            texts.append(" ".join([template, *own[:185], *prose(5000 + i, 215).split()]))
    out = near_dedup.near_duplicates(docs(spark, texts)).groupBy("class_id").count().collect()
    assert Counter(r["count"] for r in out) == {1: 500, 2: 100}


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(101, 1101, dtype=np.uint64)
    text = np.repeat([0, 1], 1000)
    s = near_dedup.signatures(text, common.mixed(np.concatenate([a, b])), np.ones(2000), 2, registers=2048)
    assert abs((s[0] == s[1]).mean() - 900 / 1100) < 0.04


def test_language_model_counts_and_beats_word_frequencies(spark):
    line = "one two three four five six seven"
    texts = [line] * 30 + [prose(i, 20) for i in range(10)] + ODD
    out = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts)).collect()}
    count = Counter(w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"])
    total, distinct = sum(count.values()), len(count)
    base = sum(np.log10((count[w] + .5) / (total + .5 * (distinct + 1))) for w in [*line.split(), "\n"])
    assert len(out) == len(texts) and out[0].train_tokens == total
    assert out[0].base_score == pytest.approx(base) and out[0].n_tokens == 8
    assert base < out[0].score < 0 and out[40].n_tokens == 1


def test_rare_contexts_keep_their_own_counts(spark):
    filler = " ".join(map(str, range(2_200_000)))
    texts = ["alpha beta", "gamma delta"] * 2 + [filler, "alpha delta", "alpha beta"]
    rows = docs(spark, texts)
    out = {r.doc_id: r for r in language_model.score_texts(rows, training=rows.doc_id < 5).collect()}
    assert out[6].score > out[5].score + 0.1 and out[6].base_score == pytest.approx(out[5].base_score)


def test_scores_equal_plain_counts_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES", 500)
    texts = [prose(i % 90, 25) for i in range(120)] + ODD
    rows = docs(spark, texts)
    aside = {r.doc_id for r in rows.where(F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"), F.lit(8)) == 0).collect()}
    tokens = [["\n", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for t in texts]

    def counts(chosen):
        return (Counter(w for i in chosen for w in tokens[i][1:]),
                Counter(p for i in chosen for p in pairwise(tokens[i])))

    training = [i for i in range(len(texts)) if i % 5]
    (word, pair), (kept_word, kept_pair) = counts(training), counts([i for i in training if i not in aside])
    total, kept, floor = sum(word.values()), sum(kept_word.values()), 1 / (len(word) + 1)

    def size(p):
        return min(max(int(np.floor(-2 * np.log2(p))), 0), 62) if p else 63

    def bucket(w):
        return min(int(np.log2(max(word[w], 1)) / 2), 15)

    histogram = np.zeros((16, 64, 64))
    for a, b in (p for i in training if i in aside for p in pairwise(tokens[i])):
        histogram[bucket(a), size(kept_pair[a, b] / max(kept_word[a], 1)), size(kept_word[b] / kept)] += 1
    mixture = language_model.learn_mixture(histogram, floor)
    out = language_model.score_texts(rows, training=F.col("doc_id") % 5 != 0).collect()
    assert histogram.sum() > 100 and len(out) == len(texts)
    for r in out:
        p = [mixture[bucket(a)] @ (pair[a, b] / max(word[a], 1), word[b] / total, floor) for a, b in pairwise(tokens[r.doc_id])]
        assert r.score == pytest.approx(np.log10(p).sum())
        assert (r.n_tokens, r.n_known) == (len(p), sum(word[w] > 0 for w in tokens[r.doc_id][1:]))


def test_language_model_stores_less_than_the_texts(spark):
    # Made-up words, most pairs of which occur once.
    picks = np.random.default_rng(5).integers(0, 2000, (400, 500))
    texts = [" ".join(f"w{k}" for k in row) for row in picks]
    folder = Path(urlparse(checkpoint_root(spark)).path)
    before = {*folder.rglob("*.parquet")}
    assert language_model.score_texts(docs(spark, texts)).count() == 400
    assert sum(p.stat().st_size for p in {*folder.rglob("*.parquet")} - before if p.is_file()) < sum(map(len, texts))


def test_texts_are_counted_where_they_are_read(spark, monkeypatch):
    plans = []

    def kept(rows, label):
        plans.append((label, rows._jdf.queryExecution().executedPlan().toString()))
        return common.stored(rows, label)

    monkeypatch.setattr(language_model, "stored", kept)
    assert language_model.score_texts(docs(spark, [prose(i, 20) for i in range(9)])).count() == 9
    counting = [plan for label, plan in plans if label == "word-counts"]
    assert counting and all(plan.count("Exchange hashpartitioning") == 1 for plan in counting)


def test_vocabulary_is_counted_without_moving_words(spark, monkeypatch):
    rows = docs(spark, [prose(i, 20) for i in range(9)] + ODD)
    plans, first = [], type(rows).first
    monkeypatch.setattr(type(rows), "first", lambda df: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), first(df))[1])
    assert language_model.score_texts(rows).count() == 9 + len(ODD)
    assert plans and all("hashpartitioning" not in plan for plan in plans)


def test_blocks_in_several_tasks_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES", 2000)
    rows = docs(spark, [prose(i % 40, 25) for i in range(60)] + ODD)
    rows = rows.union(rows).union(spark.createDataFrame([(None, "a b", "x"), (None, None, "x")], rows.schema))

    def scores():
        return sorted((r.doc_id is None, r.doc_id or 0, r.text or "", r.n_tokens, r.n_known, r.train_tokens,
                       round(r.base_score, 6), round(r.score, 6)) for r in language_model.score_texts(rows).collect())

    whole = scores()
    monkeypatch.setattr(language_model, "stored", lambda out, label: (
        common.stored(out.repartition(5) if label == "texts" else out, label)))
    assert len(whole) == rows.count() and scores() == whole


def test_texts_that_lead_each_other_are_one_pair(spark):
    alone, one, two, three, four = [(i, 0) for i in range(5)]
    rows = [(1, one, (7, 1)), (1, two, (7, 2)), (2, two, (7, 2)), (2, one, (7, 1)),  # classes that differ in a half only
            (3, three, three), (3, four, three), (4, alone, alone), (5, three, three), (5, four, three), (5, one, (7, 1))]
    members = spark.createDataFrame(rows, "band long, doc struct<a:long,b:long>, class struct<a:long,b:long>")
    classes = {doc: name for _, doc, name in rows}
    pairs = [tuple(map(tuple, r)) for r in near_dedup._led_pairs(members, 4).select("doc", "leader", "a", "b").collect()]
    assert all((a, b) == (classes[x], classes[y]) for x, y, a, b in pairs)
    found = {frozenset(p[:2]) for p in pairs}
    assert len(pairs) == len(found)
    assert {one, two} in found and found <= {frozenset((one, x)) for x in (two, three, four)}


def test_page_text_without_template(spark):
    page = ('<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div><div>Read our rules</div><div>'
            '<h1>Title {0}</h1><p>Words &amp; more\n {1}<br>x<p>Second {0}</div></div><div class="comments">no</div>')
    rows = [(i, "http://h.test/", page.format(i, prose(i, 12))) for i in range(8)]
    rows += [(8, None, None), (9, "http://solo.test", "<p>only"), (10, "http://solo.test", "")]
    out = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == f"Title 3\nWords & more {prose(3, 12)} x\nSecond 3"
    assert (out[8], out[9], out[10]) == ("", "only", "")


def host_texts(spark, pages):
    rows = [(i, "http://h.test/", p) for i, p in enumerate(pages)]
    out = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in out.orderBy("page_id").collect()]


def test_copies_of_an_article_are_no_template(spark):
    page = "<div><p>Imprint</p><div><p>{}</p><p>{}</p></div></div><script>{}</script>"
    same = [page.format("Long article", "Its end", i) for i in range(40)]
    out = host_texts(spark, same + [page.format(prose(i, 5), prose(i + 50, 5), i) for i in range(6)])
    assert set(out[:40]) == {"Long article\nIts end"} and out[40] == f"{prose(0, 5)}\n{prose(50, 5)}"


def test_text_beside_the_largest_block_stays(spark):
    page = "<div>Menu</div><div><h1>Title {0}</h1><p>Lead {0}</p><div><p>{1}</p><p>{2}</p></div></div>"
    out = host_texts(spark, [page.format(i, prose(i, 30), prose(i + 20, 30)) for i in range(8)])
    assert out[2] == f"Title 2\nLead 2\n{prose(2, 30)}\n{prose(22, 30)}"


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="content no-sidebar"><p>Body</p></div>', "Body"),
    ('<article class="post has-comments">Body</article>', "Body"),
    ('<article class="related">Body</article>', "Body"),
    ('<div class="modal"><p>Lead</p><main>Body</main></div>', "Lead Body"),
    ('<p>Body <span class="ad">buy</span>text</p><div class="big sidebar">no</div>', "Body text"),
    ('<p>Body</p><div class="comments"><article class="comment">no</article></div>', "Body")])
def test_whole_class_names_tell_what_is_no_text(html, text):
    assert " ".join(page_text._all_texts(page_text.parse(html))) == text


def test_every_licence_rule_fits_its_own_notice(spark):
    notices = ["\n\n".join(license_scan.SENTENCES[i] for i in ids) for _, ids in license_scan.RULES]
    out = [r.licences for r in license_scan.scan_licences(docs(spark, notices)).orderBy("doc_id").collect()]
    assert out == [[name] for name, _ in license_scan.RULES]


def test_standard_licence_notices(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\n it under the terms of the GNU {} as "
           "published by\n the Free Software Foundation{} either version {} of the License, or\n (at your option) any "
           "later version.\n\nThis program is distributed in the hope that it will be useful,")
    notices = {
        "GPL-3.0-or-later": gnu.format("program", ":", "General Public License", ",", 3),
        "GPL-2.0-or-later": gnu.format("program", ";", "General Public License", ";", 2),
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser General Public License", ";", 2.1),
        "AGPL-3.0-or-later": gnu.format("program", ":", "Affero General Public License", ",", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of "
                   "the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee "
               "is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
               "copies."}
    out = license_scan.scan_licences(docs(spark, list(notices.values()))).orderBy("doc_id").collect()
    assert [r.licences for r in out] == [[name] for name in notices]


def test_licences_by_sentence_sequence(spark):
    s = license_scan.SENTENCES
    mit = "\n\n".join([s["mit-title"], "Copyright 2020", s["mit-grant"].replace(" copy,", "\ncopy,"), s["mit-condition"]])
    texts = [mit, "no stop\nAll rights reserved", s["bsd-source"], *ODD]
    out = [r.licences for r in license_scan.scan_licences(docs(spark, texts)).orderBy("doc_id").collect()]
    assert out == [["MIT"], ["all-rights-reserved"], [], *[[]] * len(ODD)]


def test_language_of_held_out_texts(spark):
    own = {"xa": "amber bolt cedar dune", "xb": "vuol zyk qorr wimp"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(own[k].split() * 5)), k)
            for i in range(60) for k in [("xa", "xb")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id < 40"))
    out = language_id.identify(df.where("doc_id >= 40"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in out)
    assert {r.lang_pred for r in language_id.identify(docs(spark, [None, "", "12 !"]), model).collect()} == {"und"}


def test_copies_are_sampled_once(spark):
    rows = [(prose(i, 20), "xa") for i in range(40)] + [(prose(100, 20), "xa")] * 300
    out = language_id.sample_texts(spark.createDataFrame(rows, "text string, lang string"), {"xa": 41})
    assert out.count() == 41


def test_empty_tables(spark):
    none = docs(spark, []).selectExpr("*", "'en' AS lang")
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = token_ids.tokenizer_file()
    for out in (line_dedup.dedup_lines(none), decontaminate.find_contamination(none, bench), quality.judged(none),
                token_ids.decode(token_ids.encode(none, path), path), near_dedup.near_duplicates(none),
                language_model.score_texts(none), license_scan.scan_licences(none), page_text.main_text(pages),
                url_filter.judge_urls(pages), language_id.identify(none, language_id.train(none))):
        assert out.count() == 0


def test_common_words_come_from_every_text(spark):
    # Made-up words: each is in one percent fewer of the texts than the one before.
    rows = spark.range(20_000).selectExpr(
        "concat_ws(' ', concat('t', id), transform(filter(sequence(0, 59), k -> pmod(id * 7919 + k * 31, 100) < 95 - k), "
        "k -> concat('wort', k))) AS text", "'de' AS lang")
    known = " ".join(f"wort{k}" for k in range(quality.COMMON_WORDS)).encode()
    expected, _ = common.words(np.frombuffer(known, np.uint8), np.array([0, len(known)]), fold=False)
    assert set(quality.common_words(rows)["de"]) == set(expected.view(np.int64).tolist())


def test_common_words_count_a_text_once(spark):
    texts = [" ".join(prose(i % 50, 60).split()[:i % 9 * 7]) for i in range(120)] + ODD + ["Same same Same"] * 3
    rows = [(t, lang) for i, t in enumerate(texts) for lang in (["de", "fr", None][i % 3], "it")]
    rows += [("few texts", "nl")] * (quality.MIN_DOCUMENTS - 1)
    expected = {}
    for lang in ("de", "fr", "it"):
        n = Counter(w for t in {t for t, x in rows if x == lang and t} for w in set(re.findall(r"[^\x20\x09-\x0D]+", t)))
        raw = {w: np.frombuffer(w.encode(), np.uint8) for w in n}
        hashed = {int(common.words(b, np.array([0, len(b)]), fold=False)[0].view(np.int64)[0]): n[w] for w, b in raw.items()}
        expected[lang] = sorted(hashed, key=lambda h: (-hashed[h], h))[:quality.COMMON_WORDS]
    found = quality.common_words(spark.createDataFrame(rows, "text string, lang string"))
    assert {x: sorted(h) for x, h in found.items()} == {x: sorted(h) for x, h in expected.items()}
    assert all(len(h) == quality.COMMON_WORDS for h in found.values())


def test_common_words_of_odd_labels(spark):
    labels = ["", "en", "x" * 300, "En "]
    rows = [(t, lang) for lang in labels for t in [f"word{len(lang)} both {i}" for i in range(12)] + ["", None]]
    rows += [("word0 unlabelled", None)] * 20
    found = quality.common_words(spark.createDataFrame(rows, "text string, lang string"))
    assert set(found) == set(labels)
    for lang, hashed in found.items():
        raw = np.frombuffer(f"both word{len(lang)}".encode(), np.uint8)
        expected, _ = common.words(raw, np.array([0, len(raw)]), fold=False)
        assert set(hashed[:2]) == set(expected.view(np.int64).tolist())


def test_common_words_are_counted_by_number_of_label(spark, monkeypatch):
    rows = spark.createDataFrame([(prose(i, 20), "de") for i in range(quality.MIN_DOCUMENTS)], "text string, lang string")
    counted, run = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda *args: counted.append(run(*args)) or counted[-1])
    assert len(quality.common_words(rows)["de"]) == quality.COMMON_WORDS
    assert [dict(df.dtypes)["lang"] for df in counted] == ["int"]


def test_repeated_words_and_figures_of_odd_texts():
    texts = ["a b c a b c", "a b c", None, "", "x " * 9, "<p> é|é\n<p> é|é\n\n#", "a b", "* b c a b"]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    ((rows, raw, offs),) = common.blocks(batch)
    found = quality.measures(rows, "text", raw, offs, *common.words(raw, offs, fold=False))
    for i, text in enumerate(t or "" for t in texts):
        split = text.split()
        windows = Counter(zip(split, split[1:], split[2:]))
        repeated = {k + step for k in range(len(split) - 2) for step in range(3) if windows[tuple(split[k:k + 3])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        assert {name: int(n[i]) for name, n in found.items()} == {
            "n_words": len(split), "word_chars": len("".join(split)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}
