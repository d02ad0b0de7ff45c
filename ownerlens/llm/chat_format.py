"""Formats conversations as training text with the parts that a loss is taken over.

The rows of a conversation are brought together and sorted by Spark. A task then streams them
through a compiled template, one turn at a time, and hands on blocks of text, so that memory
follows neither the length nor the number of conversations. Control strings that occur inside
a turn are broken up reversibly, so no text can pretend to be a marker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.llm.chat_template import Piece, compile_template
from ownerlens.llm.common import releases_memory

TURN, TEXT, TEXT_END, TURN_END = "<s>", "[INST]", "[/INST]", "</s>"
CONTROL = (TURN, TEXT, TEXT_END, TURN_END)
TEMPLATE = """
{%- for turn in messages -%}
  <s>{{ turn.role | escape }}[INST]
  {%- if turn.role == 'assistant' -%}
    {% generation %}{{ turn.text | escape }}{% endgeneration %}
  {%- else -%}
    {{ turn.text | escape }}
  {%- endif -%}
  [/INST]</s>
{%- endfor -%}
"""
BLOCK_CHARS = 1 << 18
ROWS = 1024
LOSS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))


def escape(text: str | None) -> str:
    """``text`` without control strings: a backslash follows the first character of each, and
    backslashes are doubled. Null is empty."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, ROWS).columns])


def _blocks(pieces: Iterable[Piece]) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Text of about ``BLOCK_CHARS`` with the spans marked as generated; pieces stay whole."""
    parts, spans, size = [], [], 0
    for text, marked in pieces:
        if marked:
            spans.append({"start": size, "end": size + len(text)})
        parts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield "".join(parts), spans
            parts, spans, size = [], [], 0
    if parts:
        yield "".join(parts), spans


def _batches(rows: Iterable[tuple], schema: pa.Schema, weight: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of limited size; the text at position ``weight`` counts most."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight])
        if len(held) == ROWS or size >= 4 * BLOCK_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The text of every conversation: ``conv``, ``block`` (from 0), ``text`` and ``loss``, the
    spans of code points that a model would write.

    Turns without a number come last; turns of the same number are sorted by role and text.
    Rows that repeat are all kept. Null roles and texts are empty, and rows without a
    conversation are one conversation. A conversation's blocks follow each other in order.
    """
    render = compile_template(template, {"escape": escape})
    rows = conversations.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                                F.col(role).alias("role"), F.col(text).alias("text"))
    arranged = rows.repartition("conv").sortWithinPartitions(
        "conv", F.col("turn").asc_nulls_last(), "role", "text").drop("turn")
    schema = T.StructType([rows.schema["conv"], T.StructField("block", T.IntegerType()),
                           T.StructField("text", T.StringType()), T.StructField("loss", LOSS)])

    def messages(turns: Iterable[tuple]) -> Iterator[Mapping]:
        return ({"role": r or "", "text": t or ""} for _, r, t in turns)

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        out = pa.schema([("conv", first.schema.field("conv").type), ("block", pa.int32()), ("text", pa.string()),
                         ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        turns = _rows(b for part in ([first], batches) for b in part)
        yield from _batches(((conv, number, *block) for conv, own in groupby(turns, itemgetter(0))
                             for number, block in enumerate(_blocks(render(messages(own))))), out, 2)

    return arranged.mapInArrow(run, schema)


class _Reader:
    """Reads turns and marked text back from a conversation's blocks."""

    def __init__(self) -> None:
        self.turns, self.generated = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.generated_chars = self.chars = 0

    def add(self, text: str, loss: list[dict[str, int]]) -> None:
        self.chars += len(text)
        for span in loss:
            part = unescape(text[span["start"]:span["end"]])
            self.generated.update(part.encode())
            self.generated_chars += len(part)
        at = 0
        for marker in _CONTROL.finditer(text):
            self.turns.update(unescape(text[at:marker.start()]).encode())
            if marker[0] in (TEXT, TEXT_END):  # the end of a role or text
                self.turns.update(b"\n")
            self.n_turns += marker[0] == TURN
            at = marker.end()
        self.turns.update(unescape(text[at:]).encode())


def read_back(formatted: DataFrame) -> DataFrame:
    """What the text of each conversation says, as a check of a formatted corpus: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, line break, text, line break for each turn),
    ``loss_chars`` and ``loss_sha256`` (the marked text) and ``formatted_chars``.

    ``formatted`` is a result of :func:`format_conversations` with the standard template. Its
    blocks are read where they are, one at a time; a digest needs them in order.
    """
    schema = T.StructType([T.StructField("conv_id", formatted.schema["conv"].dataType)] + [
        T.StructField(n, t) for n, t in [
            ("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()),
            ("loss_sha256", T.StringType()), ("formatted_chars", T.LongType())]])

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        out = pa.schema([("conv_id", first.schema.field("conv").type), ("n_turns", pa.int64()),
                         ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                         ("formatted_chars", pa.int64())])

        def digests() -> Iterator[tuple]:
            for conv, own in groupby(_rows(b for part in ([first], batches) for b in part), itemgetter(0)):
                reader = _Reader()
                for _, _, text, loss in own:
                    reader.add(text, loss)
                yield (conv, reader.n_turns, reader.turns.hexdigest(), reader.generated_chars,
                       reader.generated.hexdigest(), reader.chars)
        yield from _batches(digests(), out, 2)

    return formatted.mapInArrow(run, schema)
