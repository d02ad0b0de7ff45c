"""Log-probability of texts under a bigram model with deleted interpolation.

A word's probability is a mixture of three maximum-likelihood estimates, from the word before
it, from the word's own frequency, and from the size of the vocabulary. The mixture depends
on how frequent the word before it is; its weights are learned by expectation-maximisation on
the counts of documents set aside from the training documents.

Every word and every pair of words that follow each other is counted, however rare it is.
Documents that stand together form blocks of a bounded size, so each block is counted where it
is read. Spark adds up the blocks' counts. Most pairs occur in one block only, which knows their
counts already; so only the totals of the others go back to the blocks, where the texts are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.common import blocks, mixed, release_memory, releases_memory, stored, words
from ownerlens.llm.language_id import is_held_out
from ownerlens.session import read_table

SET_ASIDE = 8              # one training document in so many gives held-out counts
CONTEXTS = 16              # buckets of context frequency, by powers of 4
STEPS = 40                 # of expectation-maximisation
END = np.uint64(1)         # the token after a text's last word, and before its first
TEXT_BYTES = 12 << 20      # of a block of documents, about
PARTS = 2                  # counting and scoring take so many runs each, so that one run needs less disk
_BINS = 64                 # ratio of two estimates in the held-out histogram, by half powers of 2
_ROWS = 1 << 16            # of a batch that goes back to Spark


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files behind, which otherwise stay on disk
    until the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _in_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each text's ``block``: about ``size`` bytes of texts that follow each other."""
    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            yield batch.append_column("block", pa.array(first + (before + np.cumsum(lengths, dtype=np.int64)) // size))
            before += int(lengths.sum())
    return run


def _block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The texts of one block after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]):
            if held and held[0].column("block")[0].as_py() != block[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, kind, word, pair) for each word of ``texts`` and for the END of each text;
    ``pair`` is a hash of the word and the one before it."""
    counts, tokens = [], []
    for batch in texts.select(["text"]).to_batches():
        for _, raw, offs in blocks(batch):
            hashes, n = words(raw, offs)
            tokens.append(np.insert(hashes, np.cumsum(n), END))
            counts.append(n + 1)
    word = np.concatenate(tokens)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.concatenate(counts))
    pair = mixed(mixed(np.roll(word, 1)) + word)  # every text follows an END
    return text, texts.column("kind").to_numpy().astype(np.int8)[text], word, pair


def _tally(grams: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``grams``, where each stands among them, and their counts in training
    documents and in those not set aside."""
    found, at = np.unique(grams, return_inverse=True)
    counts = [np.bincount(at, chosen, len(found)).astype(np.int64) for chosen in (kind > 0, kind == 1)]
    return found, at.astype(np.int32), np.stack(counts)


def _block_counts(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each word and pair of a block, of one part of them. Where two tasks read one
    block, each gives its own rows. Words have a ``source``, a number for each block and task."""
    def counts(texts: pa.Table, source: int) -> pa.Table:
        _, kind, *both = _tokens(texts)
        out = []
        for source, grams in zip((source, None), both, strict=True):
            chosen = grams % np.uint64(PARTS) == part
            grams, _, (n, kept) = _tally(grams[chosen], kind[chosen])
            # Neighbours with equal counts and near hashes take less room in a shuffle.
            order = np.argsort((np.minimum(n, 15) * 16 + np.minimum(kept, 15)).astype(np.uint8), kind="stable")
            out.append(pa.record_batch({
                "gram": grams[order].view(np.int64), "source": pa.repeat(pa.scalar(source, pa.int64()), len(grams)),
                "block": np.full(len(grams), texts.column("block")[0].as_py()),
                "n": n[order], "kept": kept[order]}))
        release_memory()
        return pa.Table.from_batches(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, texts in enumerate(_block_tables(batches), TaskContext.get().partitionId() << 32):
            yield from counts(texts, source).to_batches(_ROWS)
        release_memory()
    return run


def _looked_up(texts: pa.Table, totals: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some tokens of a block at a time: the text of each, and the counts of its pair, its word
    and the word before. What has no row in ``totals`` has the counts that it has in ``texts``."""
    text, kind, *both = _tokens(texts)
    given = totals.column("gram").to_numpy().view(np.uint64)
    total = np.stack([totals.column("n").to_numpy(), totals.column("kept").to_numpy()])
    found = []
    while both:  # first the pairs, then the words; neither is held any longer than needed
        grams, at, counts = _tally(both.pop(), kind)
        place = np.minimum(np.searchsorted(grams, given), len(grams) - 1)
        same = grams[place] == given
        counts[:, place[same]] = total[:, same]
        found += [at, counts]
    pair_at, pair_counts, word_at, word_counts = found
    before_at = np.roll(word_at, 1)
    for start in range(0, len(text), _ROWS):
        some = slice(start, start + _ROWS)
        yield text[some], pair_counts[:, pair_at[some]], word_counts[:, word_at[some]], word_counts[:, before_at[some]]


def _bucket(context_n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context_n, 1)) // 2, CONTEXTS - 1).astype(np.int64)


def _bin(p: np.ndarray) -> np.ndarray:
    size = np.floor(-2 * np.log2(np.where(p > 0, p, 1)))
    return np.where(p > 0, np.clip(size, 0, _BINS - 2), _BINS - 1).astype(np.int64)


def _held_out_cells(kept: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts the tokens of texts set aside by cell of the held-out histogram."""
    def cells(texts: pa.Table, totals: pa.Table) -> pa.Table:
        seen = np.zeros(CONTEXTS * _BINS * _BINS, np.int64)
        for _, pair, word, context in _looked_up(texts, totals):
            two, one = _bin(pair[1] / np.maximum(context[1], 1)), _bin(word[1] / max(1, kept))
            seen += np.bincount((_bucket(context[0]) * _BINS + two) * _BINS + one, minlength=len(seen))
        at = np.flatnonzero(seen)
        release_memory()
        return pa.table({"cell": at, "n": seen[at]})
    return cells


def _scores(mixture: np.ndarray, total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the texts of a block."""
    def scores(texts: pa.Table, totals: pa.Table) -> pa.Table:
        sums = np.zeros((4, len(texts)))
        for text, (pair_n, _), (word_n, _), (context_n, _) in _looked_up(texts, totals):
            two, one, none = mixture[:, _bucket(context_n)]
            p = two * pair_n / np.maximum(context_n, 1) + one * word_n / max(1, total) + none / (distinct + 1)
            base = np.log10((word_n + 0.5) / (total + 0.5 * (distinct + 1)))
            first, last = text[0], text[-1] + 1
            for i, x in enumerate((None, word_n > 0, base, np.log10(p))):
                sums[i, first:last] += np.bincount(text - first, x)
        n_tokens, n_known, base_score, score = sums
        release_memory()
        return pa.table({"key": texts.column("key"), "n_tokens": n_tokens.astype(np.int64),
                         "n_known": n_known.astype(np.int64), "base_score": base_score, "score": score})
    return scores


def learn_mixture(histogram: np.ndarray, floor: float) -> np.ndarray:
    """Mixture weights (bigram, word, vocabulary) of each context bucket by
    expectation-maximisation on held-out tokens: ``histogram`` counts them by bucket, bigram
    estimate and word estimate (both in half powers of 2, the first bin for zero)."""
    size = 2.0 ** (-np.arange(_BINS) / 2 + 0.25)
    size[_BINS - 1] = 0
    p = np.stack(np.broadcast_arrays(size[:, None], size[None, :], floor))
    out = np.full((CONTEXTS, 3), 1 / 3)
    for b, n in enumerate(histogram.reshape(CONTEXTS, _BINS, _BINS)):
        n = n + histogram.reshape(CONTEXTS, _BINS, _BINS).sum(0) * (10 / max(1, histogram.sum()))
        for _ in range(STEPS if n.sum() else 0):
            share = p * out[b][:, None, None]
            out[b] = (share / share.sum(0) * n).sum((1, 2)) / n.sum()
    return np.maximum(out, 1e-6) / np.maximum(out, 1e-6).sum(1, keepdims=True)


def score_texts(documents: DataFrame, text: str = "text", training: Column | None = None,
                key: str = "doc_id") -> DataFrame:
    """``documents`` plus ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the mixture), both log10.

    Rows where ``training`` is true (all by default) teach the model. Words are split at
    ASCII white space, A-Z lower-cased; every text ends in an end token, also null and empty
    ones. Input columns of the five names are replaced.
    """
    own = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    row_key = F.xxhash64(F.col(key), F.col(text))
    training = F.coalesce(training, F.lit(False)) if training is not None else F.lit(True)
    aside = F.pmod(F.xxhash64(F.lit(1), key, text), F.lit(SET_ASIDE)) == 0
    # Training documents are of kind 1, or 2 if set aside; others are of kind 0.
    # They are stored with their blocks, as another run may read them in another order.
    rows = stored(documents.select(row_key.alias("key"), F.col(text).alias("text"),
                                   F.when(~training, 0).when(aside, 2).otherwise(1).cast("int").alias("kind"))
                  .mapInArrow(_in_blocks(TEXT_BYTES), "key long, text string, kind int, block long"), "texts")

    with shuffles_removed(documents.sparkSession):
        # At most one row of each block and task has a word or pair, however frequent it is.
        everywhere = Window.partitionBy("gram")
        totals = reduce(DataFrame.union, [stored(
            rows.drop("key").mapInArrow(
                _block_counts(part), "gram long, source long, block long, n long, kept long")
            .withColumns({"all_n": F.sum("n").over(everywhere), "all_kept": F.sum("kept").over(everywhere),
                          "first": F.min("source").over(everywhere)})
            .select("block", "gram", F.col("all_n").alias("n"), F.col("all_kept").alias("kept"),
                    # One row of each word, which counts it in the whole vocabulary.
                    F.expr("source = first").alias("word"), F.expr("all_n > n").alias("elsewhere"),
                    # Texts set aside are also looked at without the others of their block.
                    F.expr("n > kept and (all_n > n or all_kept > 0)").alias("aside"))
            .where("word or elsewhere or aside"), "word-counts") for part in range(PARTS)])
        total, kept, distinct = totals.where("word").agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kept"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

        histogram = np.zeros(CONTEXTS * _BINS * _BINS)
        cells = rows.where("kind = 2").groupBy("block").cogroup(
            totals.where("aside").select("block", "gram", "n", "kept").groupBy("block")).applyInArrow(
            _held_out_cells(kept), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        for r in cells.collect():  # at most one row for each cell
            histogram[r.cell] = r.n
        mixture = learn_mixture(histogram, 1 / (distinct + 1)).T
        run = F.pmod(F.xxhash64("block"), F.lit(PARTS))
        scores = reduce(DataFrame.union, [stored(
            rows.where(run == part).groupBy("block").cogroup(
                totals.where(F.col("elsewhere") & (run == part)).select(
                    "block", "gram", "n", F.lit(0).alias("kept")).groupBy("block")).applyInArrow(
                _scores(mixture, total, distinct),
                "key long, n_tokens long, n_known long, base_score double, score double"),
            "scores") for part in range(PARTS)]).dropDuplicates(["key"])  # rows that repeat whole have one key

    kept_columns = {f"_{i}": c for i, c in enumerate(documents.columns) if c not in own}
    return (documents.select(row_key.alias("key"), *[F.col(f"`{c}`").alias(i) for i, c in kept_columns.items()])
            .join(scores, "key").select(*[F.col(i).alias(c) for i, c in kept_columns.items()], "n_tokens", "n_known",
                                        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of the four fifths that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 5, 1)
    return score_texts(docs.withColumn("held_out", held_out), training=~held_out).drop("text")
