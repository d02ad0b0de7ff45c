"""Persisted screening state: companies, shareholders and stage_log as Parquet snapshots.

Parquet cannot be updated in place, so every job writes new versions of the tables it
changes into fresh folders, then commits them by appending one manifest entry per table.
Readers take, per table, the highest committed version. A crash before the manifest
entry leaves only an unreferenced folder; a retried job writes its version again
(overwrite of its own, never-committed folder). Nothing is overwritten while being read.

A job of many small steps commits only the rows that each step changes, of all tables in one
write. Readers see them at once; the next full version of a table takes them in.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.operators.sequence import max_id

COMPANIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("court", T.StringType()),
    T.StructField("register_type", T.StringType()),
    T.StructField("register_num", T.StringType()),
    T.StructField("dk_downloaded", T.BooleanType()),
    T.StructField("pdf_parsed", T.BooleanType()),
    T.StructField("pdf_path", T.StringType()),
    T.StructField("natural_persons_count", T.LongType()),
    T.StructField("legal_entities_count", T.LongType()),
    T.StructField("parsing_confidence", T.DoubleType()),
    T.StructField("is_qualified", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
SHAREHOLDERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("share_percent", T.DoubleType()),
    T.StructField("is_natural_person", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
STAGE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("stored_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_pdf", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("stored_at", T.TimestampType()),
])
SCHEMAS: dict[str, T.StructType] = {
    "companies": COMPANIES_SCHEMA,
    "shareholders": SHAREHOLDERS_SCHEMA,
    "stage_log": STAGE_LOG_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
# Descriptive company text that reads back as '' when NULL.
TEXT_DEFAULTS = ("source_id", "city", "court", "register_type", "register_num")
MANIFEST_FIELDS = (("table", "string"), ("version", "bigint"), ("path", "string"), ("label", "string"),
                   ("last_id", "bigint"))
MANIFEST_SCHEMA = ", ".join(f"{c} {t}" for c, t in MANIFEST_FIELDS)
# Append-only tables and the columns they are stored by: a commit writes only the new rows,
# readers see every commit.
APPEND_TABLES: dict[str, tuple[str, ...]] = {"stage_log": ("stage",), "documents": ()}
# Tables that take changed rows, and the column whose values say which earlier rows these
# replace (None: an append-only table, where nothing is replaced).
CHANGES = "changes"
CHANGE_KEYS: dict[str, str | None] = {"companies": "id", "shareholders": "company_id", "stage_log": None}
CHANGE_FIELDS = {f.name: f.dataType for t in CHANGE_KEYS for f in SCHEMAS[t]}


def change_row(table: str, **columns: Column) -> Column:
    """A changed row of ``table`` for :meth:`StateStore.commit_changes`. One without an id only
    removes the earlier rows of its key."""
    return F.struct(F.lit(table).alias("table"), *[
        columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in CHANGE_FIELDS.items()])


class Entry(NamedTuple):
    """A committed table version; ``last_id`` is the largest id of an append-only table (of
    changes: of the log)."""
    table: str
    version: int
    path: str
    label: str
    last_id: int | None


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of a stored table, in order (other tables as given)."""
    if table not in SCHEMAS:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def load_companies(df: DataFrame) -> DataFrame:
    """The companies table with NULL descriptive text read back as ''."""
    out = conform(df, "companies")
    for c in TEXT_DEFAULTS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return out


class StateStore:
    """Versioned tables below ``root`` (a shared folder).

    ``base`` supplies a table's contents before its first committed version (an earlier
    system's export, say); without one an absent table reads as empty.
    """

    def __init__(self, spark: SparkSession, root: str,
                 base: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._entries: list[Entry] | None = None

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # No manifest folder: nothing is committed yet.
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def entries(self) -> list[Entry]:
        """All manifest entries: one small row per table and commit, read once per store
        object and extended by its own commits."""
        if self._entries is None:
            self._entries = [Entry(*r) for r in self._manifest().collect()]
        return self._entries

    def refresh(self) -> None:
        """Forget the cached manifest (another writer may have committed)."""
        self._entries = None

    def versions(self) -> dict[str, tuple[int, str]]:
        """Latest committed ``(version, path)`` per table."""
        latest: dict[str, tuple[int, str]] = {}
        for e in self.entries():
            if e.table not in latest or e.version > latest[e.table][0]:
                latest[e.table] = (e.version, e.path)
        return latest

    def last_id(self, table: str) -> int:
        """The largest id of an append-only table. Every commit notes it, so only a table
        without commits is read for it."""
        tables = (table, CHANGES) if table == "stage_log" else (table,)
        noted = [e.last_id for e in self.entries() if e.table in tables and e.last_id is not None]
        return max(noted) if noted else max_id(self.load(table))

    def _read(self, table: str, *paths: str) -> DataFrame:
        r = self.spark.read
        if table in SCHEMAS:
            r = r.schema(SCHEMAS[table])
        if table in APPEND_TABLES:
            r = r.option("basePath", f"{self.root}/{table}")
        return r.parquet(*paths)

    def _empty(self, table: str) -> DataFrame:
        if table in self.base:
            return conform(self.base[table], table)
        if table not in SCHEMAS:
            raise KeyError(f"table {table!r} has no committed version and no base")
        return self.spark.createDataFrame([], SCHEMAS[table])

    def load(self, table: str) -> DataFrame:
        if table in APPEND_TABLES:
            paths = sorted({e.path for e in self.entries() if e.table == table})
            out = self._empty(table)
            # One scan reads all commits, however many there are.
            out = out.unionByName(conform(self._read(table, *paths), table)) if paths else out
            return self._with_changes(out, table, 0)
        version, path = self.versions().get(table, (0, None))
        return self._with_changes(self._read(table, path) if path else self._empty(table), table, version)

    def _with_changes(self, rows: DataFrame, table: str, since: int) -> DataFrame:
        """``rows`` of a table with the changes committed after version ``since``."""
        paths = [f"{e.path}/table={table}" for e in self.entries() if e.table == CHANGES and e.version > since]
        if table not in CHANGE_KEYS or not paths:
            return rows
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("version", T.LongType())])
        changed = self.spark.read.schema(schema).option("basePath", f"{self.root}/{CHANGES}").parquet(*paths)
        key = CHANGE_KEYS[table]
        if key is not None:
            newest = changed.groupBy(key).agg(F.max("version").alias("version"))
            rows = rows.join(newest, key, "left_anti")
            changed = changed.join(newest, [key, "version"], "left_semi").where(F.col("id").isNotNull())
        return conform(rows, table).unionByName(conform(changed, table))

    def load_version(self, table: str, version: int) -> DataFrame:
        """One committed version of a table (for an append-only table: the rows it added)."""
        paths = [e.path for e in self.entries() if e.table == table and e.version == version]
        if not paths:
            raise KeyError(f"no version {version} of {table!r}")
        return conform(self._read(table, paths[0]), table)

    def load_companies(self) -> DataFrame:
        return load_companies(self.load("companies"))

    def commit(self, tables: Mapping[str, DataFrame], label: str,
               version: int | None = None) -> int:
        """Write new versions of ``tables`` and commit them together.

        For an append-only table the DataFrame holds only the rows to append.

        ``version`` pins the version number (a stream's batch id, so a replayed batch
        rewrites the same folder); by default it is one above the highest committed one.
        Returns the version.
        """
        if version is None:
            version = self._next_version()
        rows = []
        for table, df in tables.items():
            # Commits of an append-only table are partitions, so that one scan can read them.
            path = f"{self.root}/{table}/{'version=' if table in APPEND_TABLES else 'v'}{version:08d}"
            writer = conform(df, table).write.mode("overwrite")
            last_id = None
            if table in APPEND_TABLES:
                has_id = "id" in SCHEMAS[table].names
                last_id = self.last_id(table) if has_id else None
                writer.partitionBy(*APPEND_TABLES[table]).parquet(path)
                if has_id:
                    last_id = max(last_id, max_id(self._read(table, path)))
            else:
                writer.parquet(path)
            rows.append(Entry(table, version, path, label, last_id))
        self._note(rows)
        return version

    def commit_changes(self, changes: DataFrame, label: str) -> dict[str, Row]:
        """Commit the changed rows (see :func:`change_row`) of one step, one or more for each table
        in ``CHANGE_KEYS``, in one write. Returns each table's ``last_id`` among them, and how many
        ``rows`` and ``qualified`` companies they are."""
        version = self._next_version()
        path = f"{self.root}/{CHANGES}/version={version:08d}"
        changes.write.mode("overwrite").partitionBy("table").parquet(path)
        sums = {r["table"]: r for r in self.spark.read.schema(changes.schema).parquet(path).groupBy("table").agg(
            F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows"),
            F.count_if("is_qualified").alias("qualified")).collect()}
        self._note([Entry(CHANGES, version, path, label, sums["stage_log"]["last_id"])])
        return sums

    def _next_version(self) -> int:
        return 1 + max((e.version for e in self.entries()), default=0)

    def _note(self, rows: list[Entry]) -> None:
        """Append entries to the manifest, which commits them."""
        values = F.array(*[F.struct(*[F.lit(v).cast(t).alias(c) for (c, t), v in zip(MANIFEST_FIELDS, r)])
                           for r in rows])
        (self.spark.range(1, numPartitions=1).select(F.inline(values))
         .write.mode("append").json(self._manifest_path))
        self.entries().extend(rows)

    def committed_labels(self) -> set[str]:
        """Labels of all commits, used to skip finished stages after a restart."""
        return {e.label for e in self.entries()}


# SQL statement (DuckDB dialect, tables as views) of the companies table as loaded.
LOAD_COMPANIES_SQL = """
SELECT id, coalesce(source_id, '') AS source_id, name, coalesce(city, '') AS city,
       coalesce(court, '') AS court, coalesce(register_type, '') AS register_type,
       coalesce(register_num, '') AS register_num, dk_downloaded, pdf_parsed, pdf_path,
       natural_persons_count, legal_entities_count, parsing_confidence, is_qualified,
       created_at, updated_at
FROM companies
"""
