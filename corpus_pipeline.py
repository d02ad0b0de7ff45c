"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the session, what the stage before kept, and the folder of input tables.
``run`` writes every stage's result as Parquet before the next one reads it, so a failed
stage can be repeated on its own. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import fingerprint, stored
from ownerlens.llm.decontaminate import find_contamination
from ownerlens.llm.line_dedup import dedup_lines
from ownerlens.llm.near_dedup import keep_first
from ownerlens.llm.quality import judged
from ownerlens.llm.token_ids import decode, encode, tokenizer_file
from ownerlens.session import read_table

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """For stages that return the columns they get: columns beyond those of documents take
    neutral names meanwhile, as an operator may give its own results the same ones."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {c: c if c in DOCUMENT else f"_extra{i}" for i, c in enumerate(docs.columns)}
        out = stage(spark, docs.toDF(*names.values()), folder)
        return out.select(*[F.col(n).alias(c) for c, n in names.items()])
    return run


@keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like text of a known language; the others go."""
    return judged(docs).where("kept").select(*docs.columns)


@keeps_columns
def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that many of them share; ``n_chars`` follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


@keeps_columns
def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return keep_first(docs)


@keeps_columns
def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without much benchmark text; the others go."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit), their number, and whether
    they decode to the text again."""
    path = tokenizer_file()
    # A fingerprint stands for the text once it is encoded, which keeps rows small.
    rows = docs.select("doc_id", "lang", "source", "text",
                       fingerprint(F.coalesce("text", F.lit(""))).alias("before"))
    coded = decode(encode(rows, path).drop("text"), path)
    return coded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        "ids", (fingerprint(F.col("decoded")) == F.col("before")).alias("is_exact"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
