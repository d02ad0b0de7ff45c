"""Helpers the text operators share: stored intermediates and vectorised word hashing."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.session import new_workspace

# White space between words and around lines: [\x20\x09-\x0D].
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps read only the columns they need, a lost executor loses nothing, and Spark
    knows the table's real size when it picks a join.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def fingerprint(text: Column) -> Column:
    """128 bits that stand for a text (two independent 64-bit hashes)."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def release_memory() -> None:
    """Give freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releases_memory(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """For functions that a Python worker runs over batches: give freed memory back to the
    system at the end, as the worker then idles beside the next stage."""
    @wraps(run)
    def released(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()
    return released


def joined_by_text(documents: DataFrame, found: DataFrame, text: str, names: list[str],
                   how: str = "left") -> DataFrame:
    """``documents`` with the columns ``names`` of ``found``, which has a row for each text by
    its fingerprint ``doc``. Columns of ``documents`` that aren't used later aren't moved;
    those named like the new ones are replaced."""
    kept = {f"_{i}": c for i, c in enumerate(documents.columns) if c not in names}
    rows = documents.select(fingerprint(F.coalesce(text, F.lit(""))).alias("_doc"),
                            *[F.col(f"`{c}`").alias(i) for i, c in kept.items()])
    return rows.join(found.withColumnRenamed("doc", "_doc"), "_doc", how).select(
        *[F.col(i).alias(c) for i, c in kept.items()], *names)


def blocks(batch: pa.RecordBatch, column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``size`` bytes of text each, so that memory does not
    follow the batch: (rows, the texts' bytes end to end, each text's start and the end).
    A longer text is a slice of its own; null texts are empty."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offs, offs[start] + size, "right")) - 1)
        stop = min(stop, len(texts))
        yield (batch.slice(start, stop - start), raw[offs[start]:offs[stop]],
               offs[start:stop + 1] - offs[start])
        start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit number for each byte, and the same with A-Z as a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    folded = codes.copy()
    folded[65:91] = codes[97:123]
    return codes, folded


@lru_cache(maxsize=1)
def space_bytes() -> np.ndarray:
    """Which bytes are white space."""
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    return space


_BASE = 0x2545F4914F6CDD1B


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    up, down = np.empty(n, np.uint64), np.empty(n, np.uint64)
    for out, b in ((up, _BASE), (down, pow(_BASE, -1, 1 << 64))):
        out[0] = 1
        done = 1
        while done < n:
            step = min(done, n - done)
            out[done:done + step] = out[:step] * np.uint64(pow(b, done, 1 << 64))
            done += step
    return up, down


def words(raw: np.ndarray, offs: np.ndarray, fold: bool = True,
          between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The words [^\\x20\\x09-\\x0D]+ of texts that lie end to end: a 64-bit hash of each
    word (of A-Z as a-z if ``fold``), and how many words each text has. ``between`` names other
    bytes that separate words (a flag for each of the 256)."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offs) - 1, np.int64)
    codes = byte_codes()[fold]
    gap = (space_bytes() if between is None else between)[raw]
    begins, ends = ~gap, ~gap
    begins[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    # A text's first and last byte also bound a word.
    inner = offs[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    begins[inner] = ~gap[inner]
    ends[inner - 1] = ~gap[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(1 << max(20, (len(raw) - 1).bit_length()))
    sums = np.empty(len(raw) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[raw] * up[:len(raw)], out=sums[1:])
    hashes = mixed((sums[last] - sums[first]) * down[first])
    return hashes, np.diff(np.searchsorted(first, offs))
