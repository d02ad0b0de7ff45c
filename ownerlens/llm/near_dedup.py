"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text is the set of its five-word shingles, a shingle weighted by 1 + ln(its count).
Every shingle arrives at the signature's registers as a Poisson process of the rate of its
weight; a register keeps the earliest arrival. Once a shingle's next arrival is later than
every register's, it ends early. Two texts agree in a register with the probability Jaccard
similarity of their weights. Bands of registers give candidates, which are verified on
their full shingle sets.

Exact copies are one text from the start. Within a band's bucket no pairs are listed:
everyone is compared with a leader. Texts that still are in different classes then meet in
buckets of any two bands, whose members are more alike, and there with several leaders.

Leaders may be like neither of two texts that are like each other. So texts that share a
band's bucket with another class are last joined on their rarest shingles: two sets of a
given similarity must share one of these, however the shingles are ordered (prefix filter).
With the frequent ones last, what many texts have in common forms no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import blocks, fingerprint, mixed, releases_memory, stored, words
from ownerlens.session import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4        # at a similarity of 0.8, 0.02 % of pairs share no band
LEADERS = 4                # of each bucket of two bands
CELLS = 1 << 20            # of the table by which shingles are ordered from rare to frequent

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_LEAST = 1e-9              # for rounding, where a similarity is reached exactly
_FLUSH = 200_000           # shingles in a batch


def shingles(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of texts that lie end to end: (text, hash, count), sorted. A text of
    fewer words, but not none, has one shingle of all its words."""
    hashes, counts = words(raw, offs)
    text = np.repeat(np.arange(len(counts)), counts)
    last = np.repeat(np.cumsum(counts), counts)  # where each word's text ends
    first = np.repeat(np.cumsum(counts) - counts, counts)
    at = np.arange(len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    for step in range(SHINGLE):
        inside = at + step < last
        out[inside] = mixed(out[inside] + _GOLD) + hashes[at[inside] + step]
    whole = (at + SHINGLE <= last) | (at == first)
    text, out = text[whole], mixed(out[whole])
    order = np.lexsort((out, text))
    text, out = text[order], out[order]
    new = np.ones(len(out), bool)
    new[1:] = (text[1:] != text[:-1]) | (out[1:] != out[:-1])
    at = np.flatnonzero(new)
    return text[at], out[at], np.diff(np.append(at, len(out)))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """The ProbMinHash signature of each of ``n`` texts: in each register, the shingle that
    arrived first (0 where a text has none)."""
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    live, time, arrival = np.arange(len(hashes)), np.zeros(len(hashes)), 0
    while len(live):
        arrival += 1
        chance = mixed(hashes[live] ^ np.uint64(arrival * int(_GOLD) % 2**64))
        time = time - np.log(((chance >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights[live]
        slot = text[live] * registers + (mixed(chance) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        winner[slot[won]] = hashes[live[won]]
        latest = earliest.reshape(n, registers).max(1)
        going = time < latest[text[live]]
        live, time = live[going], time[going]
    return winner.reshape(n, registers)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    h = np.zeros((len(signature), BANDS), np.uint64)
    for r in range(ROWS):
        h = mixed(h + _GOLD) + signature[:, r::ROWS]
    return mixed(h + np.arange(BANDS, dtype=np.uint64))


@releases_memory
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offs in blocks(batch):
            text, hashes, counts = shingles(raw, offs)
            bands = band_hashes(signatures(text, hashes, 1 + np.log(counts), rows.num_rows))
            some = np.bincount(text, minlength=rows.num_rows) > 0
            bands = [b.tolist() if s else [] for b, s in zip(bands.view(np.int64), some)]
            yield pa.record_batch({"doc": rows.column("doc"),
                                   "bands": pa.array(bands, pa.list_(pa.int64()))})


@releases_memory
def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offs in blocks(batch):
            text, hashes, _ = shingles(raw, offs)
            ends = np.searchsorted(text, np.arange(1, rows.num_rows))
            sets = [s.tobytes() for s in np.split(hashes, ends)]
            yield pa.record_batch({"doc": rows.column("doc"), "shingles": pa.array(sets, pa.binary())})


@releases_memory
def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Jaccard similarity of each pair's shingle sets."""
    for batch in batches:
        out = []
        for a, b in zip(batch.column("x"), batch.column("y")):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / max(1, len(both) - shared))
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                               "similarity": pa.array(out, pa.float64())})


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (doc, class) after ``links`` (a, b) between classes joined some of them; a
    class is named by its smallest member. Labels spread over the links and then jump along
    the labels found, so long chains take few steps."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    label = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "labels")
    while True:
        near = (both.join(label.withColumnRenamed("a", "b"), "b").groupBy("a")
                .agg(F.min("to").alias("near")))
        step = label.join(near, "a").select("a", F.least("to", "near").alias("next"), "to")
        jump = label.select(F.col("a").alias("next"), F.col("to").alias("far"))
        step = stored(step.join(jump, "next", "left").select(
            "a", F.least("next", F.coalesce("far", "next")).alias("next"), "to"), "labels")
        label = step.select("a", F.col("next").alias("to"))
        if step.where(F.col("next") != F.col("to")).isEmpty():
            break
    moved = label.withColumnRenamed("a", "class")
    return classes.join(moved, "class", "left").select(
        "doc", F.coalesce("to", "class").alias("class"))


def near_classes(documents: DataFrame, text: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """(doc, class) for every distinct text that has a near-duplicate: ``doc`` is the text's
    fingerprint, ``class`` the smallest fingerprint of its class."""
    texts = documents.select(fingerprint(F.coalesce(text, F.lit(""))).alias("doc"),
                             F.col(text).alias("text"))
    bands = stored(texts.mapInArrow(_sketches, "doc struct<a:long,b:long>, bands array<long>")
                   .groupBy("doc").agg(F.first("bands").alias("bands")), "sketches")
    single = bands.select("doc", F.explode("bands").alias("band"))
    shared = single.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    candidates = stored(single.join(shared, "band", "left_semi").select("doc").distinct()
                        .join(bands, "doc"), "candidates")
    sets = stored(texts.join(candidates.select("doc"), "doc", "left_semi")
                  .mapInArrow(_shingle_sets, "doc struct<a:long,b:long>, shingles binary")
                  .groupBy("doc").agg(F.first("shingles").alias("shingles")), "shingles")
    classes = candidates.select("doc", F.col("doc").alias("class"))
    one = F.explode("bands")
    two = F.explode(F.flatten(F.transform("bands", lambda x, i: F.transform(
        F.slice("bands", i + 2, BANDS), lambda y: F.xxhash64(x, y)))))
    for bucket, leaders in ((one, 1), (two, LEADERS)):
        members = candidates.join(classes, "doc").select("doc", "class", bucket.alias("band"))
        classes = _linked(classes, _led_pairs(members, leaders), sets, similarity)
    members = candidates.join(classes, "doc").select("doc", "class", one.alias("band"))
    return _linked(classes, _rare_pairs(members, sets, similarity), sets, similarity)


def _linked(classes: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``classes`` after those of alike texts among ``pairs`` were joined."""
    pairs = (stored(pairs, "pairs").join(sets.withColumnRenamed("shingles", "x"), "doc")
             .join(sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("y")), "leader")
             .select("a", "b", "x", "y"))
    links = stored(pairs.mapInArrow(_similarities, "a struct<a:long,b:long>, b struct<a:long,b:long>, "
                                                   "similarity double")
                   .where(F.col("similarity") >= similarity).select("a", "b").distinct(), "links")
    return stored(merge_classes(classes, links), "classes")


def _in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Those of ``members`` whose bucket has several classes."""
    halves = [F.col("class.a"), F.col("class.b")]
    mixed_bands = members.groupBy("band").agg(
        F.struct(*map(F.min, halves)).alias("low"), F.struct(*map(F.max, halves)).alias("high"))
    return members.join(mixed_bands.where("low != high").select("band"), "band", "left_semi")


def _led_pairs(members: DataFrame, leaders: int) -> DataFrame:
    """(doc, leader, a, b): every member of a bucket with each leader of another class, and
    the two classes. Leaders have the smallest hashes, which differ between buckets. Two texts
    that lead each other are one pair."""
    # Most buckets have one class only, so they go before leaders are looked for.
    members = stored(_in_mixed_buckets(members), "members")
    found = [F.min(F.struct(F.xxhash64("doc", "band", F.lit(i)).alias("rank"), "doc", "class"))
             for i in range(leaders)]
    led = members.groupBy("band").agg(F.array(*found).alias("leads"))
    pairs = members.join(led.select("band", F.explode("leads").alias("lead")), "band").where(
        F.col("class") != F.col("lead.class"))
    both = F.struct("doc", "class"), F.struct("lead.doc", "lead.class")
    return pairs.select(F.least(*both).alias("x"), F.greatest(*both).alias("y")).select(
        F.col("x.doc").alias("doc"), F.col("y.doc").alias("leader"), F.col("x.class").alias("a"),
        F.col("y.class").alias("b")).distinct()


@releases_memory
def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each cell."""
    n = np.zeros(CELLS, np.int64)
    for batch in batches:
        for s in batch.column("shingles"):
            np.add.at(n, _cells(np.frombuffer(s.as_buffer(), np.uint64)), 1)
    at = np.flatnonzero(n)
    yield pa.record_batch({"cell": at, "n": n[at]})


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def _rare_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(doc, leader, a, b): all pairs of texts of different classes that may reach
    ``similarity``, and their classes. Texts without another class in any bucket are left out."""
    texts = stored(_in_mixed_buckets(members).select("doc", "class").distinct().join(sets, "doc"), "unsettled")
    counts = texts.select("shingles").mapInArrow(_frequencies, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(CELLS, np.int64)
    frequency[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(frequency)

    @releases_memory
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of which a similar set must have one, rarest first."""
        for batch in batches:
            start, held, n = 0, [], 0
            for i, s in enumerate(batch.column("shingles"), 1):
                s = np.frombuffer(s.as_buffer(), np.uint64)
                most = len(s) - int(np.ceil(similarity * len(s) - _LEAST)) + 1
                held.append((s[np.lexsort((s, shared.value[_cells(s)]))[:most]], len(s)))
                n += most
                if n >= _FLUSH or i == batch.num_rows:
                    sizes = [len(h) for h, _ in held]
                    rows = batch.select(["doc", "class"]).slice(start, i - start).take(
                        pa.array(np.repeat(np.arange(len(held)), sizes)))
                    yield pa.record_batch({
                        "doc": rows.column("doc"), "class": rows.column("class"),
                        "size": np.repeat([k for _, k in held], sizes).astype(np.int32),
                        "left": np.concatenate([k - np.arange(len(h)) for h, k in held]).astype(np.int32),
                        "shingle": np.concatenate([h for h, _ in held]).view(np.int64)})
                    start, held, n = i, [], 0

    rare = stored(texts.mapInArrow(rarest, "doc struct<a:long,b:long>, class struct<a:long,b:long>, size int, "
                                           "left int, shingle long"), "rarest")
    # Two sets share at least this part of their summed sizes. ``left`` counts a set's shingles
    # from this one on; the first shared one must leave enough. The smaller set needs fewer.
    part = similarity / (1 + similarity)
    smaller = rare.where(F.col("left") >= 2 * part * F.col("size") - _LEAST).select(
        "shingle", F.col("doc").alias("leader"), F.col("class").alias("b"), F.col("size").alias("size_b"),
        F.col("left").alias("left_b"))
    # Classes meet before their members do, so a large class is never compared with itself.
    met = rare.withColumnRenamed("class", "a").join(smaller.select("shingle", "b").distinct(), "shingle").where("a != b")
    return met.join(smaller, ["shingle", "b"]).where(
        (F.col("size_b") <= F.col("size")) & (F.col("size_b") >= similarity * F.col("size") - _LEAST)
        & (F.least("left", "left_b") >= part * (F.col("size") + F.col("size_b")) - _LEAST)).select(
        "doc", "leader", "a", "b").distinct()


def text_classes(documents: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row per distinct text: ``doc`` (its fingerprint), ``class_id`` (the smallest
    ``order`` of its class), ``class_size`` (rows of the class), ``first`` (order and row hash
    of the class's first row) and ``repeats`` (rows equal to that one)."""
    known = stored(documents.select(
        fingerprint(F.coalesce(text, F.lit(""))).alias("doc"),
        F.struct(F.col(order).isNull().alias("none"), F.col(order).alias("id"),
                 F.xxhash64(*documents.columns).alias("hash")).alias("row"))
        .groupBy("doc", "row").agg(F.count(F.lit(1)).alias("n")), "documents")
    known = known.join(near_classes(documents, text), "doc", "left").withColumn(
        "class", F.coalesce("class", "doc"))
    classes = known.groupBy("class").agg(F.min(F.struct("row", "n")).alias("first"),
                                         F.sum("n").alias("class_size"))
    return (known.select("doc", "class").distinct().join(classes, "class")
            .select("doc", F.col("first.row.id").alias("class_id"), "class_size",
                    F.col("first.row").alias("first"), F.col("first.n").alias("repeats")))


def near_duplicates(documents: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``documents`` plus ``class_id`` (the smallest ``order`` of the row's class of exact and
    near copies), ``class_size`` (its rows) and ``is_first`` (whether the row is the first of
    its class by ``order``; rows that repeat it whole are marked too).

    Texts without words are alike only if they are equal; null counts as empty, and a null
    ``order`` sorts last. Input columns of the three names are replaced.
    """
    return _flagged(documents, text_classes(documents, text, order), text, order).drop("repeats")


def _flagged(documents: DataFrame, texts: DataFrame, text: str, order: str) -> DataFrame:
    own = ("class_id", "class_size", "is_first", "repeats")
    rows = documents.select(
        F.struct("*").alias("row"), fingerprint(F.coalesce(text, F.lit(""))).alias("doc"),
        F.xxhash64(*documents.columns).alias("hash"))
    first = (F.col("row")[order].eqNullSafe(F.col("class_id")) & (F.col("hash") == F.col("first.hash")))
    return rows.join(texts, "doc").select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c not in own],
        "class_id", "class_size", first.alias("is_first"), "repeats")


def keep_first(documents: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``documents`` with one row of each class of exact and near copies, its first."""
    texts = stored(text_classes(documents, text, order), "classes")
    first = _flagged(documents, texts, text, order).where("is_first")
    once = first.where("repeats = 1")
    if not texts.where("repeats > 1").isEmpty():
        once = once.union(first.where("repeats > 1").dropDuplicates(["class_id"]))
    return once.select(*documents.columns)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Class and class size of every document, and which document of each class is its first."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id", "class_size", "is_first")
