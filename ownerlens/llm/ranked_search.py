"""Ranks documents for many queries at once, by weighted term frequency.

Documents are indexed where they are read, a segment at a time, so no list of a frequent term
is ever moved or gathered. In a segment, the documents of each term's list are clustered by
similarity into blocks, and a block keeps, for every term, the largest value that any of its
documents has. The sum of a query's terms over these values is a bound for all documents of the
block. A block is skipped only if that bound is below the query's lowest score in its best
results so far; the documents of all others are scored exactly. Lists are worked off from the
term of most weight to that of least, and a query is done once its remaining terms can't lift a
document into its results. Tasks hand back their best results, which Spark ranks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.llm.common import blocks, mixed, releases_memory, words
from ownerlens.session import new_workspace, read_table

QUERIES = 2000       # queries answered in one pass over the documents
BLOCK = 32           # documents in a block, on average
SKETCH = 16          # dimensions in which documents are compared to cluster them
ROWS = 8192          # documents in a segment, about
ROUNDING = 1 + 1e-9  # bounds are added up in doubles, so they are raised by more than they can lose

# Bytes that no term holds: ASCII other than digits and letters.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Queries:
    """Terms of all queries (sorted hashes) and each query's terms with their repeats."""
    terms: np.ndarray
    owners: list[tuple[np.ndarray, np.ndarray]]  # by term: queries, repeats
    own_terms: list[tuple[np.ndarray, np.ndarray]]  # by query: terms, repeats


@dataclass
class Segment:
    """Weighted values of the queries' terms in some documents, by document."""
    ids: np.ndarray
    starts: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values of ``docs``, and where each document's begin."""
        n = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(n)
        return np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + n, n), ends - n


def _found_terms(raw: np.ndarray, offs: np.ndarray,
                 terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts that lie end to end: the number of terms of each, and (text, position in
    ``terms``, repeats) for those in ``terms``, sorted."""
    hashes, counts = words(raw, offs, between=NO_TERM)
    at = np.searchsorted(terms, hashes)
    known = np.flatnonzero(np.append(terms, np.uint64(0))[at] == hashes) if len(terms) else np.zeros(0, int)
    pair, times = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * max(1, len(terms)) + at[known],
                            return_counts=True)
    return counts, pair // max(1, len(terms)), pair % max(1, len(terms)), times


def _statistics(terms: np.ndarray) -> Callable:
    """Documents that hold each term; under -1, those with any term, and the terms of all."""
    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, raw, offs in blocks(batch):
                counts, _, term, _ = _found_terms(raw, offs, terms)
                held += np.bincount(term, minlength=len(terms))
                docs, length = docs + int((counts > 0).sum()), length + int(counts.sum())
        used = np.flatnonzero(held)
        yield pa.record_batch({"term": np.append(used, -1), "docs": np.append(held[used], docs),
                               "length": np.append(np.zeros(len(used), np.int64), length)})
    return run


@releases_memory
def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offs in blocks(batch):
            hashes, counts = words(raw, offs, between=NO_TERM)
            text = np.repeat(np.arange(len(counts)), counts)
            yield pa.record_batch([rows.column("query").take(pa.array(text)), pa.array(hashes.view(np.int64))],
                                  ["query", "term"])


def _clustered(sketch: np.ndarray) -> np.ndarray:
    """A block number for each document: that of the most similar of a few of them."""
    chosen = sketch[::BLOCK]
    return (sketch @ chosen.T).argmax(1) if len(chosen) > 1 else np.zeros(len(sketch), int)


class Best:
    """Each query's best results so far: scores and ids, highest first, then smallest id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]
        self.floor = np.ones(queries, np.int64)  # lowest score that can still be a result

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor[query]
        if good.any():
            scores = np.concatenate([self.rows[query][0], scores[good]])
            ids = np.concatenate([self.rows[query][1], ids[good]])
            order = np.lexsort((ids, -scores))[:self.top]
            self.rows[query] = scores[order], ids[order]
            if len(order) == self.top:
                self.floor[query] = scores[order[-1]]


def search_segment(segment: Segment, queries: Queries, best: Best) -> None:
    """Add the segment's documents to the queries' best results."""
    size = len(queries.terms)
    docs = np.repeat(np.arange(len(segment.ids)), np.diff(segment.starts))
    by_term = np.argsort(segment.term, kind="stable")
    present, first = np.unique(segment.term[by_term], return_index=True)
    largest = np.zeros(size, np.int64)
    largest[present] = np.maximum.reduceat(segment.value[by_term], first) if len(present) else 0
    # Documents with the same terms and values point the same way in the sketch.
    code = mixed(np.arange(1, size + 1, dtype=np.uint64))
    sign = np.where(code >> np.uint64(63), -1.0, 1.0)[segment.term]
    cell = docs * SKETCH + (code % np.uint64(SKETCH)).astype(int)[segment.term]
    sketch = np.bincount(cell, sign * segment.value, len(segment.ids) * SKETCH).reshape(-1, SKETCH)
    sketch = sketch / (np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9)

    height = segment.value.astype(float)
    rest = np.array([(largest[t] * n).sum() for t, n in queries.own_terms], np.int64)
    seen = np.zeros((len(queries.own_terms), len(segment.ids)), bool)
    weights = np.zeros(size, np.int64)
    lists = np.append(first, len(by_term))
    for i in np.argsort(-largest[present], kind="stable"):
        term = present[i]
        owners, repeats = queries.owners[term]
        open_ = rest[owners] >= best.floor[owners]
        if open_.any():
            held = docs[by_term[lists[i]:lists[i + 1]]]
            block = _clustered(sketch[held])
            at, starts = segment.entries(held)
            n = np.diff(np.append(starts, len(at)))
            width = block.max() + 1
            summary = np.zeros((size, width))
            np.maximum.at(summary.reshape(-1), segment.term[at] * width + np.repeat(block, n), height[at])
            for query in owners[open_]:
                own, times = queries.own_terms[query]
                bound = (times * ROUNDING) @ summary[own]
                left = held[(bound >= best.floor[query])[block] & ~seen[query, held]]
                if len(left):
                    seen[query, left] = True
                    weights[own] = times
                    at, starts = segment.entries(left)
                    best.add(query, np.add.reduceat(weights[segment.term[at]] * segment.value[at], starts),
                             segment.ids[left])
                    weights[own] = 0
        rest[owners] -= largest[term] * repeats


def _segments(batches: Iterator[pa.RecordBatch], terms: np.ndarray, weight: np.ndarray, total: int,
              length: int) -> Iterator[Segment]:
    """Documents with their weighted values, some thousand at a time."""
    parts, rows_held = [], 0
    for batch in batches:
        for rows, raw, offs in blocks(batch):
            counts, doc, term, times = _found_terms(raw, offs, terms)
            m = 25 + 75 * counts * total // length
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * m[doc]))
            some = value > 0
            parts.append((rows.column("id").to_numpy(), np.bincount(doc[some], minlength=len(counts)),
                          term[some], value[some]))
            rows_held += len(counts)
            if rows_held >= ROWS:
                yield _joined(parts)
                parts, rows_held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[np.ndarray, ...]]) -> Segment:
    ids, counts, term, value = map(np.concatenate, zip(*parts))
    return Segment(ids, np.append(0, np.cumsum(counts)), term, value)


def _answers(documents: DataFrame, terms: pa.Table, top: int, result: T.StructType) -> DataFrame:
    """Each task's best documents for the queries of ``terms`` (query, term, count)."""
    asked = terms.column("query").combine_chunks().dictionary_encode(null_encoding="encode")
    keys, number = asked.dictionary, asked.indices.to_numpy()
    hashes, term = np.unique(terms.column("term").to_numpy().view(np.uint64), return_inverse=True)
    repeats = terms.column("count").to_numpy()
    counted = documents.select("text").mapInArrow(_statistics(hashes), "term long, docs long, length long")
    held, total, length = np.zeros(len(hashes), np.int64), 0, 0
    for t, n, size in counted.groupBy("term").agg(F.sum("docs"), F.sum("length")).collect():
        if t < 0:
            total, length = n, size
        else:
            held[t] = n
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def grouped(by: np.ndarray, other: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(by, kind="stable")
        cuts = np.searchsorted(by[order], np.arange(n + 1))
        return [(other[order[a:b]], repeats[order[a:b]]) for a, b in zip(cuts, cuts[1:])]

    queries = Queries(hashes, grouped(term, number, len(hashes)), grouped(number, term, len(keys)))

    @releases_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(keys), top)
        for segment in _segments(batches, hashes, weight, total, max(1, length)):
            search_segment(segment, queries, best)
        for query, (scores, ids) in enumerate(best.rows):
            yield pa.record_batch([keys.take(pa.array(np.full(len(ids), query))), pa.array(ids), pa.array(scores)],
                                  ["query", "id", "score"])

    return documents.where(F.col("id").isNotNull()).mapInArrow(search, result)


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id",
                   text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item``, ``rank``, ``key``, ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as
    a-z. Null and empty texts have none. An item without terms, or whose terms are in no
    document or in nearly all, gives no rows. Item rows that repeat whole count once; several
    texts of one item are one query. Every document row counts; those without a key (a whole
    number) count in the statistics only. Equal scores are ranked by key.

    The documents are read twice for every ``QUERIES`` items; the terms of that many items are
    what the driver and each task hold.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("query"), F.col(item_text).alias("text")).distinct()
    schema = T.StructType([items.schema["query"], T.StructField("term", T.LongType())])
    terms = items.mapInArrow(_query_terms, schema).groupBy("query", "term").count()
    result = T.StructType([items.schema["query"], T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    path = new_workspace(spark, "search")
    parts = max(1, -(-items.count() // QUERIES))
    for part in range(parts):
        asked = terms.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).toArrow()
        _answers(documents, asked, top, result).write.mode("append").parquet(path)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = spark.read.schema(result).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        F.col("query").alias(item), "rank", F.col("id").alias(key), "score")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
