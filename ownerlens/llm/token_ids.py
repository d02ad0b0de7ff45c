"""Byte-level BPE encoding that encodes what documents share once, and its decoding.

Texts are cut into content-defined chunks: a chunk ends where a rolling hash of the last 16
bytes has its low bits clear, so a passage copied between documents falls into the same
chunks wherever it stands. One pass counts the chunks of the corpus; those that most
documents share are encoded once and broadcast. Every other chunk is encoded where it is
found, word by word from a cache, so the dictionary's bound changes no result.

A chunk border may cut a word. Tokens never cross from a visible character to a following
blank, so encodings agree with that of the whole text up to the last such point before a
border and from the first one after it. What lies between is encoded again, and the stretch
widens over whole chunks until it has such points at both ends.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.llm.common import blocks, byte_codes, mixed, releases_memory
from ownerlens.session import read_table

CHUNK_BITS = 9             # a chunk ends at about one byte in 2**9
MAX_SHARED = 8_192         # chunks in the broadcast dictionary
MAX_SHARED_BYTES = 2_048   # longest chunk in it: at most 16 MB of text in all
CACHED_WORDS = 300_000

# Characters that every version of Unicode classes alike.
_LATIN = re.compile("[!-~\u00a1-\u024f]+")
_PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BLANK_AFTER_BLANK = re.compile(r"\s ")
_SAFE = re.compile(r"(?<=\S)(?= )")


def chunk_ends(raw: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """Where the chunks of texts that lie end to end end; each text's end is one too."""
    h = byte_codes()[0].astype(np.uint32)[raw]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    at = np.flatnonzero((h >> np.uint32(32 - CHUNK_BITS)) == 0) + 1
    text = np.searchsorted(offs, at, "left") - 1
    at = at[(at - offs[text] >= 16) & (at < len(raw))]
    at = at[(raw[at] & 0xC0) != 0x80]  # not within a character
    return np.union1d(at, offs[1:])


def _token_bytes(tokenizer) -> list[bytes]:
    """The bytes of every token id."""
    # The 256 bytes as the vocabulary writes them: printable ones as themselves, the others
    # as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        out[i] = special.get(i) or bytes(byte[c] for c in token)
    return out


class Encoder:
    """Encodes texts as the tokenizer file does, special tokens in the text included."""

    def __init__(self, path: str, shared: dict[str, bytes] | None = None):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}  # a word that follows a blank: its ids with the blank
        self.shared = shared or {}
        vocabulary = self.tokenizer.get_vocab()
        self.blank_first = np.zeros(max(vocabulary.values()) + 1, bool)
        self.blank_first[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
        self.fast = None

    def merge_by_id(self) -> None:
        """Encode plain words with a faster encoder of the same vocabulary. Only for files
        that pass ``merges_in_order``."""
        import tiktoken

        special = self.tokenizer.get_added_tokens_decoder()
        self.fast = tiktoken.Encoding("words", pat_str=_PRETOKENS, special_tokens={}, mergeable_ranks={
            b: i for i, b in enumerate(_token_bytes(self.tokenizer)) if i not in special})

    def plain(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, by the library alone."""
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, texts: list[str]) -> None:
        """Cache the words of ``texts`` that are new."""
        new = set()
        for t in texts:
            new.update(t.split(" "))
        new.difference_update(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = {w for t in texts for w in t.split(" ")}
        odd = [w for w in new if not _LATIN.fullmatch(w) or "<|" in w or self.fast is None]
        self.words.update(zip(odd, self.plain([f" {w}" for w in odd])))
        new = list(new.difference(odd))
        # Many words are encoded as one text: each starts with its blank's token.
        for i in range(0, len(new), 1000):
            part = new[i:i + 1000]
            ids = np.array(self.fast.encode_ordinary("".join([f" {w}" for w in part])), "<u4")
            starts = np.flatnonzero(self.blank_first[ids]) * 4
            ids = ids.tobytes()
            ends = [*starts[1:].tolist(), len(ids)]
            self.words.update(zip(part, [ids[a:b] for a, b in zip(starts.tolist(), ends)]))

    def stretch(self, text: str) -> bytes:
        """Ids of a text that starts and ends at points where no token crosses."""
        if _BLANK_AFTER_BLANK.search(text) or text[-1:] == " ":
            return b"".join(self.plain(_SAFE.split(text)))
        first, *rest = text.split(" ")
        head = self.plain([first])[0] if first else b""
        return head + b"".join(map(self.words.__getitem__, rest))

    def text(self, chunks: list[str]) -> bytes:
        """Ids of the text that ``chunks`` make up."""
        out, open_end = [], ""
        for chunk in chunks:
            first = _SAFE.search(chunk)
            if first is None:  # no safe point: the open stretch widens over it
                open_end += chunk
                continue
            known = self.shared.get(chunk)
            last = chunk.rfind(" ")
            while chunk[last - 1].isspace():
                last = chunk.rfind(" ", 0, last)
            out.append(self.stretch(open_end + chunk[:first.start()]))
            body = known if known is not None else self.stretch(chunk[first.start():last])
            out.append(body)
            open_end = chunk[last:]
        out.append(self.stretch(open_end))
        return b"".join(out)


def body_of(chunk: str) -> str:
    """The part of a chunk whose ids don't depend on what stands around it."""
    safe = [m.start() for m in _SAFE.finditer(chunk)]
    return chunk[safe[0]:safe[-1]] if safe else ""


def _chunk_hashes(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunk ends, a 64-bit hash of each chunk)."""
    ends = chunk_ends(raw, offs)
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    if not len(raw):
        return ends, np.zeros(0, np.uint64)
    place = np.arange(len(raw), dtype=np.uint64) - np.repeat(starts, ends - starts).astype(np.uint64)
    codes = mixed(raw.astype(np.uint64) + (place << np.uint64(8)) + np.uint64(1))
    return ends, mixed(np.add.reduceat(codes, starts))


def shared_chunks(documents: DataFrame, path: str, text: str = "text",
                  most: int = MAX_SHARED) -> dict[str, bytes]:
    """The ids of the chunks that most documents share: chunk -> ids of its body.

    All chunks of all texts are counted. At most ``most`` chunks of ``MAX_SHARED_BYTES``
    reach the driver, whatever the corpus holds.
    """
    texts = documents.select(F.col(text).alias("text"))

    @releases_memory
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offs in blocks(batch):
                _, h = _chunk_hashes(raw, offs)
                h, n = np.unique(h, return_counts=True)
                yield pa.record_batch({"h": h.view(np.int64), "n": n})

    top = [r.h for r in texts.mapInArrow(hashes, "h long, n long").groupBy("h")
           .agg(F.sum("n").alias("n")).where("n > 1")
           .orderBy(F.desc("n"), "h").limit(most).collect()]
    wanted = documents.sparkSession.sparkContext.broadcast(np.sort(np.array(top, np.int64)))

    @releases_memory
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, raw, offs in blocks(batch):
                ends, h = _chunk_hashes(raw, offs)
                h = h.view(np.int64)
                hit = np.flatnonzero(np.isin(h, wanted.value))
                rows = {}
                for i in hit.tolist():
                    start = int(ends[i - 1]) if i else 0
                    if int(h[i]) not in seen and ends[i] - start <= MAX_SHARED_BYTES:
                        rows[int(h[i])] = raw[start:ends[i]].tobytes().decode()
                seen.update(rows)
                yield pa.record_batch({"h": pa.array(list(rows), pa.int64()),
                                       "chunk": pa.array(list(rows.values()), pa.string())})

    @releases_memory
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            chunks = batch.column("chunk").to_pylist()
            bodies = [body_of(c) for c in chunks]
            encoder.learn(bodies)
            yield pa.record_batch({"chunk": batch.column("chunk"), "ids": pa.array(
                [encoder.stretch(b) for b in bodies], pa.binary())})

    rows = (texts.mapInArrow(found, "h long, chunk string").groupBy("h")
            .agg(F.min("chunk").alias("chunk")).select("chunk")
            .mapInArrow(encoded, "chunk string, ids binary").collect())
    return {r.chunk: bytes(r.ids) for r in rows}


@lru_cache(maxsize=2)
def _encoder(path: str, fast: bool = False) -> Encoder:
    encoder = Encoder(path)
    if fast:
        encoder.merge_by_id()
    return encoder


@lru_cache(maxsize=2)
def token_table(path: str) -> list[bytes]:
    """The bytes of every token id of a tokenizer file."""
    from tokenizers import Tokenizer

    return _token_bytes(Tokenizer.from_file(path))


@lru_cache(maxsize=2)
def merges_in_order(path: str) -> bool:
    """Whether the file's merges come in the order of the ids they make."""
    from tokenizers import Tokenizer

    model = json.loads(Tokenizer.from_file(path).to_str())["model"]
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return ids == sorted(set(ids))


def encode(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``documents`` plus ``ids``: the token ids of the whole text as little-endian unsigned
    32-bit integers, exactly as the tokenizer file gives them. A null or empty text has no
    ids. An input column named ``ids`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(shared_chunks(documents, path, text))
    fast = merges_in_order(path)
    kept = documents.drop("ids")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.BinaryType())])

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, fast)
        encoder.shared = shared.value
        for batch in batches:
            for rows, raw, offs in blocks(batch, text):
                ends = chunk_ends(raw, offs)
                encoder.learn([t for t in rows.column(text).to_pylist() if t])
                stops = np.searchsorted(ends, offs[1:], "right").tolist()
                ends, data, ids, at, begin = ends.tolist(), raw.tobytes(), [], 0, 0
                for stop in stops:
                    chunks = []
                    for end in ends[at:stop]:
                        if end > begin:
                            chunks.append(data[begin:end].decode())
                            begin = end
                    at = max(at, stop)
                    ids.append(encoder.text(chunks))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())],
                                                 [*rows.schema.names, "ids"])
        del encoder
        _encoder.cache_clear()  # idle workers hold no cache

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` plus ``decoded``: the text of its ``ids``, special tokens included. Null
    ids give an empty text; an input column named ``decoded`` is replaced."""
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(path)
        for batch in batches:
            for rows, _, _ in blocks(batch, "ids"):
                texts = [b"".join([table[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])
                         .decode("utf-8", "replace") for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, "decoded"])
        del table
        token_table.cache_clear()

    return kept.mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder`` (TOKENIZER_DIR if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Per document, ``n_tokens`` and digests of its ids and of the text they decode to."""
    coded = decode(encode(documents.select("doc_id", F.col(text).alias("text")), path)
                   .drop("text"), path)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_file())
