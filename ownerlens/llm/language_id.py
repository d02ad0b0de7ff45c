"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by follow-the-regularised-leader with an elastic-net penalty, which
leaves most of them at zero; a temperature fitted on labelled texts set aside for it turns
scores into probabilities. Inverse document frequencies count all labelled texts; the
weights are fitted on a sample of about ``MAX_SAMPLE`` distinct ones at most, shared equally
among the languages, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.llm.common import blocks
from ownerlens.session import read_table

BITS = 14                  # n-grams of 1 to 3 characters fall into 2**14 features
ORDERS = 3
MAX_SAMPLE = 6_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.05
UNKNOWN = "und"

_ROWS, _BLOCK = 256, 1 << 20   # texts and bytes whose counts are held at a time


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch in parts of limited length and text."""
    for start in range(0, batch.num_rows, _ROWS):
        for part, _, _ in blocks(batch.slice(start, _ROWS), column, _BLOCK):
            yield part


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """How often each text has each feature (texts x features)."""
    lower = [(t or "").lower() for t in texts]
    chars = np.frombuffer("".join(lower).encode("utf-32-le"), "<u4")
    sizes = np.array([len(t) for t in lower])
    text = np.repeat(np.arange(len(lower)), sizes)
    out = np.zeros(len(lower) << BITS, np.int64)
    h = np.full(len(chars), 0x811C9DC5, np.uint32)
    for order in range(min(ORDERS, len(chars))):
        n = len(chars) - order
        h = (h[:n] ^ chars[order:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        inside = text[:n] == text[order:]
        feature = (h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)
        out += np.bincount((text[:n][inside] << BITS) + feature[inside], minlength=len(out))
    return out.reshape(len(lower), 1 << BITS)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of unit length."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n: int) -> np.ndarray:
    """Weights (features x languages) from sparse rows (features, values) and their labels."""
    z, g2 = np.zeros((1 << BITS, n)), np.zeros((1 << BITS, n))

    def weights(z: np.ndarray, g2: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(g2)) / ALPHA + L2), 0)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], g2[at])
            p = softmax(x @ w)
            p[labels[i]] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(g2[at] + g * g) - np.sqrt(g2[at])) / ALPHA * w
            g2[at] += g * g
    return weights(z, g2)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels likeliest."""
    def loss(t: float) -> float:
        return -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 121), key=loss)) if len(labels) else 1.0


class LanguageModel:
    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.idf = languages, idf
        self.weights, self.temperature = weights.astype(np.float32), temperature

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, its probability) of each text; UNKNOWN and 0 without a letter."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            known[:] = False
        p = (softmax(tf_idf(ngram_counts(texts), self.idf) @ self.weights / self.temperature)
             if known.any() else np.zeros((len(texts), 1)))
        best = p.argmax(1)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, np.clip(p.max(1), 0, 1), 0.0))


def sample_texts(rows: DataFrame, distinct: dict[str, int]) -> DataFrame:
    """About ``MAX_SAMPLE`` distinct texts of ``rows`` (text, lang) at most, the same number for
    each language, from the number of ``distinct`` texts in each."""
    each = MAX_SAMPLE / len(distinct)
    share = F.create_map(*[F.lit(v) for k, n in distinct.items() for v in (k, min(1.0, each / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    # A text is drawn with all its copies, of which one is kept.
    return rows.where(drawn).dropDuplicates(["lang", "text"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a language or text are ignored."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                df += (ngram_counts(part.column("text").to_pylist()) > 0).sum(0)
        at = np.flatnonzero(df)
        yield pa.record_batch({"at": at.astype(np.int32), "n": df[at]})

    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                      F.countDistinct(F.xxhash64("text")).alias("distinct")).collect()
    sizes = {r.lang: r.distinct for r in counts}
    if not sizes:
        return LanguageModel([], np.ones(1 << BITS), np.zeros((1 << BITS, 1)), 1.0)
    languages, total = sorted(sizes), sum(r.n for r in counts)
    idf = np.full(1 << BITS, np.log(1 + total) + 1, np.float32)
    for r in (rows.select("text").mapInArrow(frequencies, "at int, n long")
              .groupBy("at").agg(F.sum("n").alias("n")).collect()):
        idf[r["at"]] = np.log((1 + total) / (1 + r["n"])) + 1

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x = tf_idf(ngram_counts(part.column("text").to_pylist()), idf)
                at = [np.flatnonzero(v).astype(np.int32) for v in x]
                yield pa.record_batch({
                    "lang": part.column("lang"),
                    "at": pa.array([a.tobytes() for a in at], pa.binary()),
                    "x": pa.array([v[a].tobytes() for v, a in zip(x, at)], pa.binary())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        for b in batches:
            for k, at, x in zip(*(b.column(i).to_pylist() for i in range(3))):
                sample.append((k, np.frombuffer(at, np.int32), np.frombuffer(x, np.float32)))
        sample.sort(key=lambda s: (s[0], s[1].tobytes(), s[2].tobytes()))
        labels = np.array([languages.index(k) for k, _, _ in sample], int)
        aside = np.arange(len(sample)) % 5 == 4  # for the temperature
        vectors = [s[1:] for s in sample]
        w = fit_ftrl([v for v, a in zip(vectors, aside) if not a], labels[~aside], len(languages))
        scores = np.array([x @ w[at] for (at, x), a in zip(vectors, aside) if a]).reshape(-1, len(languages))
        yield pa.record_batch({"w": pa.array([w.tobytes()], pa.binary()),
                               "t": [fit_temperature(scores, labels[aside])]})

    fitted = (sample_texts(rows, sizes).mapInArrow(sparse, "lang string, at binary, x binary")
              .repartition(1).mapInArrow(fit, "w binary, t double").first())
    return LanguageModel(languages, idf, np.frombuffer(fitted.w).reshape(1 << BITS, -1), fitted.t)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` plus ``lang_pred`` and ``score``, from the text alone. Null texts and
    texts without a letter are ``und`` with score 0. Input columns of these names are
    replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                langs, scores = shared.value.predict(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    [*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def is_held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == fold


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that a quarter of them, the
    held-out ones, took no part in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", is_held_out(F.col("doc_id"), 4, 2))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
