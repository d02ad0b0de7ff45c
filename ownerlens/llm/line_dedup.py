"""Repeated lines across a corpus: levelled sorted runs of line counts.

Each batch of documents adds one sorted run of (line hash, documents that hold it). A new
batch first merge-anti-joins the runs: lines already known to be frequent are not stored
again. When a level holds ``fanout`` runs they are merged into one run of the next level,
so n batches leave about log n runs. A line found in ``min_docs`` documents or more is
frequent, and loses all its occurrences in every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import ASCII_SPACE, ascii_lower, fingerprint
from ownerlens.session import new_workspace, read_table

MIN_DOCS = 10
BATCHES = 4
_KEY = ["a", "b"]


def lines_of(text: Column) -> Column:
    """A text's lines, split at \\n; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer ASCII white space and the case of A-Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


class LineRuns:
    """The runs of one corpus below ``folder``.

    ``runs`` lists (level, path); keep it to go on with the same runs later.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS,
                 fanout: int = 3, runs: list[tuple[int, str]] | None = None):
        self.spark, self.folder = spark, folder
        self.min_docs, self.fanout = min_docs, fanout
        self.runs: list[tuple[int, str]] = list(runs or [])
        self._made = len(self.runs)

    def _totals(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema("a long, b long, n long").parquet(*paths)
                .groupBy(*_KEY).agg(F.sum("n").alias("n")))

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self._made:06d}"
        counts.sortWithinPartitions(*_KEY).write.parquet(path)
        self._made += 1
        self.runs.append((level, path))

    def add(self, documents: DataFrame, text: str = "text") -> None:
        """Count the lines of a new batch into a run of its own, then compact full levels.
        Each row is one document; a line repeated within it counts once."""
        keys = F.array_distinct(F.transform(lines_of(F.col(text)), line_key))
        counts = (documents.select(F.explode(keys).alias("key")).where(F.length("key") >= 1)
                  .select(fingerprint(F.col("key")).alias("key")).select("key.*")
                  .groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n")))
        if self.runs:
            counts = counts.join(self.frequent().hint("merge"), _KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fanout:
            self._write(self._totals([p for _, p in full]), level + 1)
            self.runs = [r for r in self.runs if r not in full]
            level += 1

    def frequent(self) -> DataFrame:
        """The hashes (a, b) of lines that ``min_docs`` documents or more hold."""
        return self._totals([p for _, p in self.runs]).where(F.col("n") >= self.min_docs).select(*_KEY)


def drop_lines(documents: DataFrame, frequent: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the lines in ``frequent``, plus ``n_lines`` (before) and
    ``n_dropped``. Input columns of those two names are replaced; all others stay.

    Which lines go is found once per distinct text, on narrow rows of hashes and line
    numbers; only the last join moves texts, and copies of one text may be split there.
    """
    clean = F.coalesce(F.col(text), F.lit(""))
    # The hash is made before the lines are listed, once for each text.
    places = (documents.select(fingerprint(clean).alias("doc"), lines_of(F.col(text)).alias("lines"))
              .select("doc", F.posexplode("lines").alias("at", "line"))
              .select("doc", "at", fingerprint(line_key(F.col("line"))).alias("key"))
              .select("doc", "at", "key.*"))
    hits = (places.join(frequent, _KEY, "left_semi").groupBy("doc")
            .agg(F.collect_set("at").alias("gone")))
    rows = documents.select(F.struct("*").alias("row"), fingerprint(clean).alias("doc"))
    lines = lines_of(F.col("row")[text])
    kept = F.when(F.col("gone").isNull(), F.coalesce(F.col("row")[text], F.lit(""))).otherwise(
        F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")),
            lambda i: F.get(F.col("lines"), i)), "\n"))
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return (rows.join(hits, "doc", "left").withColumn("lines", lines)
            .select(*[(kept if c == text else F.col("row")[c]).alias(c) for c in names],
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))


def dedup_lines(documents: DataFrame, text: str = "text", min_docs: int = MIN_DOCS,
                batches: int = BATCHES) -> DataFrame:
    """All ``documents`` without their frequent lines (see ``drop_lines``).

    The table is dealt into ``batches`` by a hash of the text and each is added to fresh
    runs in turn. Null and empty texts become empty texts of one line; an empty table gives
    an empty result; a text whose lines all go becomes empty.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, new_workspace(spark, "line-runs"), min_docs)
    batch = F.pmod(F.xxhash64(text), F.lit(batches))
    for i in range(batches):
        runs.add(documents.where(batch == i), text)
    return drop_lines(documents, runs.frequent(), text)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many were dropped as frequent, and a digest of the rest."""
    out = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
