"""Quality rules: does a document look like text of a known language?

Two histograms of each document, its classes of characters and its common words, are
compared with the same histograms of whole languages by Jensen-Shannon distance. The
references are learned from all documents of each language that pass the base rules of
length and repetition: common words from their totals, character classes from the median
document, which junk in the corpus doesn't move. Which words are common is learned too, so
every labelled language has a reference. The nearest language counts. Histograms of
short texts are noise, so each comparison needs a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.llm.common import blocks, fingerprint, releases_memory, space_bytes, stored, words
from ownerlens.session import read_table

COMMON_WORDS = 40          # of each language, those in most of its different texts
MIN_DOCUMENTS = 10         # a language with fewer has no reference of its own
LANGUAGES = 200            # labels with a reference, those of most documents
# Character classes: a-z, A-Z, digits, white space, punctuation, other ASCII, beyond ASCII.
PUNCTUATION = ".,;:'\"()-"
SYMBOLS = "#*$%&|<>"
CLASSES = 7
SHARES = 1001              # a class's share of a text, in thousandths

MIN_WORDS = 50             # base rule, and guard of the word comparison
MAX_REPEATED = 50          # base rule: percent of words in repeated 3-word windows
MIN_CHARS = 100            # guard of the character comparison
# A histogram of n items strays from its language by about 1/sqrt(n) of itself, so the limits
# are (for long texts, what is added to it over sqrt(n)).
CHAR_LIMIT = (0.18, 0.6)
WORD_LIMIT = (0.33, 0.6)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class References:
    """Sorted hashes of the common words of all languages, and each language's histograms of
    character classes and of those words."""
    words: np.ndarray
    languages: dict[str, tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _byte_classes() -> np.ndarray:
    """Each byte's character class; CLASSES for bytes within a character."""
    out = np.full(256, 5)
    out[97:123], out[65:91], out[48:58] = 0, 1, 2
    out[space_bytes()] = 3
    out[[ord(c) for c in PUNCTUATION]] = 4
    out[128:192], out[192:] = CLASSES, 6
    return out


@lru_cache(maxsize=1)
def _symbol_bytes() -> np.ndarray:
    """Which bytes are symbols of markup or code."""
    out = np.zeros(256, bool)
    out[[ord(c) for c in SYMBOLS]] = True
    return out


def _sums(flags: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.array([np.count_nonzero(flags[a:b]) for a, b in pairwise(offs.tolist())], np.int64)


def histograms(raw: np.ndarray, offs: np.ndarray, hashes: np.ndarray, counts: np.ndarray,
               known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its characters by class, and its words by ``known`` word (others last)."""
    n = len(counts)
    width = CLASSES + 1
    chars = np.bincount(np.repeat(np.arange(n) * width, np.diff(offs)) + _byte_classes()[raw], minlength=n * width)
    at = np.searchsorted(known, hashes)
    word = np.where(np.append(known, np.uint64(0))[at] == hashes, at, len(known))
    width_w = len(known) + 1
    common = np.bincount(np.repeat(np.arange(n) * width_w, counts) + word, minlength=n * width_w)
    return chars.reshape(n, width)[:, :CLASSES], common.reshape(n, width_w)


def repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, its words in 3-word windows that the text holds twice or more."""
    out = np.zeros(len(counts), np.int64)
    if len(hashes) < 3:
        return out
    text = np.repeat(np.arange(len(counts)), counts)
    h = hashes * np.uint64(3)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + h[2:]
    window ^= text[2:].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    inside = np.flatnonzero(text[:-2] == text[2:])
    order = inside[np.argsort(window[inside])]
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    hit = np.zeros(len(hashes), bool)
    for step in range(3):
        hit[order[twice] + step] = True
    return np.bincount(text[hit], minlength=len(counts))


def measures(rows: pa.RecordBatch, text: str, raw: np.ndarray, offs: np.ndarray,
             hashes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The base figures of each text (see MEASURES)."""
    inside = (raw & 0xC0) != 0x80
    dup = []
    for t in rows.column(text).to_pylist():
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        dup.append(len(lines) - len(set(lines)))
    return {"n_words": counts,
            "word_chars": _sums(inside & ~space_bytes()[raw], offs),
            "n_symbols": _sums(_symbol_bytes()[raw], offs),
            "n_dup_lines": np.array(dup, np.int64),
            "n_repeat_words": repeated_words(hashes, counts)}


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row's shares from the reference's."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1e-9)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        b = np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def common_words(rows: DataFrame) -> dict[str, list[int]]:
    """The common words of each language in ``rows`` (text, lang), as hashes: those that most of
    its different texts hold, counted over all of them."""
    found = (rows.where("lang is not null").groupBy("lang").count().where(F.col("count") >= MIN_DOCUMENTS)
             .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect())
    if not found:
        return {}
    langs = [r.lang for r in found]
    learned = rows.where(F.col("lang").isin(langs)).withColumn("doc", fingerprint(F.col("text")))
    # Only texts that may have copies are moved to drop these.
    copied = stored(learned.groupBy("lang", "doc").count().where("count > 1").select("lang", "doc"), "copied-texts")
    different = learned.join(copied, ["lang", "doc"], "left_anti").select("lang", "text").unionByName(
        learned.join(copied, ["lang", "doc"], "left_semi").select("lang", "text").distinct())

    @releases_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offs in blocks(batch):
                hashes, counts = words(raw, offs, fold=False)
                lang = part.column("lang")
                lang = pc.index_in(lang, pa.array(langs, lang.type)).to_numpy().astype(np.int64)
                # Words are numbered, so that one number stands for a word of a text, or of a language.
                found, word = np.unique(hashes, return_inverse=True)
                size = max(1, len(found))
                # With counts np.unique sorts, which takes a fraction of the time that its hash table takes.
                once, _ = np.unique(np.repeat(np.arange(len(counts)) * size, counts) + word, return_counts=True)
                text, word = np.divmod(once, size)
                pairs, n = np.unique(lang[text] * size + word, return_counts=True)
                lang, word = np.divmod(pairs, size)
                yield pa.record_batch({"lang": lang.astype(np.int32), "word": found[word].view(np.int64), "n": n})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (different.mapInArrow(count, "lang int, word long, n long")
           .groupBy("lang", "word").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMMON_WORDS).collect())
    out: dict[str, list[int]] = {lang: [] for lang in langs}
    for r in top:
        out[langs[r.lang]].append(r.word)
    return out


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """The histograms of each labelled language, from all its documents that pass the base
    rules. What reaches the driver is bounded by ``LANGUAGES``."""
    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    learned = common_words(rows)
    known = np.unique(np.array([w for ws in learned.values() for w in ws], np.int64).view(np.uint64))

    @releases_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offs in blocks(batch):
                hashes, counts = words(raw, offs, fold=False)
                chars, common = histograms(raw, offs, hashes, counts, known)
                langs = np.array(rows.column("lang").to_pylist(), object)
                good = ~base_failed({"n_words": counts,
                                     "n_repeat_words": repeated_words(hashes, counts)})
                share = 1000 * chars // np.maximum(chars.sum(1, keepdims=True), 1)
                share += np.arange(CLASSES) * SHARES
                out = []
                for x in learned.keys() & set(langs):
                    mine = good & (langs == x)
                    n = np.concatenate([np.bincount(share[mine].ravel(), minlength=CLASSES * SHARES),
                                        common[mine].sum(0)])
                    out += [(x, i, int(n[i])) for i in np.flatnonzero(n).tolist()]
                yield pa.RecordBatch.from_pylist(
                    [{"lang": x, "at": i, "n": n} for x, i, n in out],
                    pa.schema([("lang", pa.string()), ("at", pa.int32()), ("n", pa.int64())]))

    cells = (rows.mapInArrow(count, "lang string, at int, n long")
             .groupBy("lang", "at").agg(F.sum("n").alias("n")).collect())
    size = CLASSES * SHARES
    out = {r.lang: np.zeros(size + len(known) + 1) for r in cells}
    for r in cells:
        out[r.lang][r.at] = r.n
    return References(known, {x: (_medians(v[:size].reshape(CLASSES, SHARES)), v[size:])
                              for x, v in sorted(out.items())})


def _medians(counts: np.ndarray) -> np.ndarray:
    """The median share of each class, from how many documents have each share."""
    below = counts.cumsum(1)
    return (below < below[:, -1:] / 2).sum(1) + 0.5


def judge(documents: DataFrame, references: References, text: str = "text") -> DataFrame:
    """``documents`` plus the base figures, ``base_failed``, ``char_distance``,
    ``word_distance`` (to the nearest language; null below the minimum length or without
    references) and ``kept``. A null or empty text has no words and fails the base rules.
    Input columns of these names are replaced."""
    added = T._parse_datatype_string(
        f"{MEASURES}, base_failed boolean, char_distance double, word_distance double, kept boolean")
    kept = documents.drop(*added.names)
    schema = T.StructType([*kept.schema.fields, *added.fields])

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offs in blocks(batch, text):
                hashes, counts = words(raw, offs, fold=False)
                m = measures(rows, text, raw, offs, hashes, counts)
                chars, common = histograms(raw, offs, hashes, counts, references.words)
                failed = base_failed(m)
                near = [np.min([distance(x, ref[i]) for ref in references.languages.values()], axis=0)
                        if references.languages else np.full(len(counts), np.nan)
                        for i, x in enumerate((chars, common))]
                good = ~failed
                for far, size, least, (limit, noise) in (
                        (near[0], chars.sum(1), MIN_CHARS, CHAR_LIMIT),
                        (near[1], counts, MIN_WORDS, WORD_LIMIT)):
                    far[size < least] = np.nan
                    good &= ~(far > limit + noise / np.sqrt(np.maximum(size, 1)))
                new = [*(pa.array(v, pa.int64()) for v in m.values()), pa.array(failed),
                       *(pa.array(v, from_pandas=True) for v in near), pa.array(good)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new],
                                                 [*rows.schema.names, *added.names])

    return kept.mapInArrow(run, schema)


def judged(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``judge`` against the references of the documents themselves."""
    return judge(documents, language_references(documents, text, lang), text)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base figures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judged(docs).drop("text", "lang")
