import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from ownerlens.llm import ranked_search
from ownerlens.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(documents, items, top=10):
    """Every document scored for every item, with Python's own integers."""
    docs = [(i, Counter(terms(t))) for i, t in documents]
    total = sum(1 for _, c in docs if c)
    length = sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    queries = defaultdict(Counter)
    for i, t in set(items):
        queries[i].update(terms(t))
    out = []
    for item, asked in queries.items():
        scores = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * total // max(1, length)
            score = sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, n in asked.items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def check(spark, documents, items):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, rank int, score string")
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items)


def test_ranking_of_stored_texts(spark, odd):
    def rows(name, key):
        t = pq.read_table(f"{odd}/{name}.parquet", columns=[key, "text"]).to_pydict()
        return list(zip(t[key], t["text"]))
    check(spark, rows("documents", "doc_id"), rows("benchmark", "item_id"))


def test_odd_texts_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 3)  # several passes
    monkeypatch.setattr(ranked_search, "ROWS", 50)
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ärger", "ÄRGER", "٣", "x_y", "kK"]
    documents = [(i, " ".join(vocabulary[int(j)] for j in rng.zipf(1.3, rng.integers(1, 60)) % 65)) for i in range(400)]
    documents += [(1000 + i, "w1 w2 w50 w51") for i in range(100)]  # copies
    documents += [(2000, None), (2001, ""), (2002, " \n.,"), (None, "w50 w51"), (2003, "w3 " * 50_000), documents[0]]
    items = [(i, " ".join(vocabulary[int(j)] for j in rng.integers(0, 65, 6))) for i in range(8)]
    items += [(20, "w50 W51 w50"), (21, None), (22, "nowhere"), (23, "w4"), (23, "w9"), (20, "w50 W51 w50")]
    check(spark, documents, items)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])
