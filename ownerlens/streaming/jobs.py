"""Structured Streaming jobs: landing folders and outcome feeds processed incrementally.

Every stream keeps its progress in a checkpoint folder, so a restart resumes where it
stopped; the only stream state is the file source's log of files already seen (a file
replaced later under the same path is not read again). Micro-batches are applied with
``foreachBatch``, which is at-least-once, so each batch commits under a label derived
from its batch id and a replayed batch that finds its label committed does nothing.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownerlens.operators import files as files_ops
from ownerlens.plans import jobs
from ownerlens.session import checkpointed
from ownerlens.sources.state_store import StateStore

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Landed files keep the time they were written upstream, which can be months old. The file
# source skips, after its first batch, files older than this relative to the newest one
# seen; it must cover the oldest file that can still arrive. The cost is a longer log of
# seen files in the checkpoint.
MAX_FILE_AGE = "100000d"


def relative_paths(df: DataFrame, root: str) -> DataFrame:
    """Paths of a ``binaryFile`` stream relative to its root folder, with the file table's
    column names (``path, modification_time, length, content``)."""
    prefix = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*" + re.escape(root.strip("/")) + "/"
    return df.select(F.regexp_replace("path", prefix, "").alias("path"),
                     F.col("modificationTime").alias("modification_time"), "length", "content")


def _file_stream(spark: SparkSession, folder: str, glob: str | None,
                 max_files: int | None) -> DataFrame:
    r = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
         .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.load(folder)


def _table_stream(spark: SparkSession, feed: str, schema: str, max_files: int | None) -> DataFrame:
    """Rows of Parquet files as they arrive."""
    return (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", str(max_files or 1000)).parquet(feed))


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint. Batch numbers start again with a new
    checkpoint, so a commit's label needs both."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def company_import_stream(spark: SparkSession, store: StateStore, landing: str,
                          checkpoint: str, as_of: dt.datetime | str,
                          max_files_per_batch: int | None = None, listing: bool = False) -> DataFrame:
    """Import company-list files as they land, oldest first, each file once.

    ``landing`` is either the folder they land in (``binaryFile``, which never lists empty
    files and names that start with ``_`` or ``.``) or, with ``listing=True``, a feed of the
    file table as Parquet files, in which every file appears. Each micro-batch imports its files exactly as the batch import job does; new ids
    continue from the largest stored one, so the final table equals one batch import.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"import-stream:{_query_id(spark, checkpoint)}:{batch_id}"
        if label in store.committed_labels():
            return
        jobs.company_import_job(store, batch if listing else relative_paths(batch, landing), as_of, label=label)

    stream = (_table_stream(spark, landing, f"{LISTING_SCHEMA}, content binary", max_files_per_batch) if listing
              else _file_stream(spark, landing, None, max_files_per_batch))
    _run(stream, handle, checkpoint, "company_import_stream")
    return store.load("companies")


def fetch_outcome_stream(spark: SparkSession, store: StateStore, feed: str, feed_schema: str,
                         checkpoint: str, as_of: dt.datetime | str,
                         max_files_per_batch: int | None = None) -> DataFrame:
    """Apply fetch outcomes arriving as Parquet files to the companies table.

    The latest applied outcome per company is kept as a table; an outcome older than the
    applied one (a late delivery) or a replayed copy changes nothing. A company gets one
    download event, when its first outcome is applied.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"fetch-stream:{_query_id(spark, checkpoint)}:{batch_id}"
        if label in store.committed_labels():
            return
        jobs.apply_new_outcomes(store, batch, as_of, label, log_retries=False)

    _run(_table_stream(spark, feed, feed_schema, max_files_per_batch), handle, checkpoint, "fetch_outcome_stream")
    return store.load("companies")


def landing_stream(spark: SparkSession, store: StateStore, landing: str, filings: DataFrame,
                   checkpoint: str, as_of: dt.datetime | str,
                   max_files_per_batch: int | None = None, listing: bool = False) -> DataFrame:
    """Parse each newly landed, complete document of a queued company exactly once.

    ``landing`` is either the storage folder itself (read with ``binaryFile``; Spark's
    file sources never list zero-byte files) or, with ``listing=True``, a feed of the
    storage listing as Parquet files of ``path, modification_time, length`` rows, in
    which zero-byte documents appear like any other. Partial downloads are ignored;
    files matching no queued company are ignored. Each micro-batch runs the parse job
    restricted to its files, so after all files have arrived the companies table equals
    one batch parse over the same inputs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"landing-stream:{_query_id(spark, checkpoint)}:{batch_id}"
        if label in store.committed_labels():
            return
        landed = (batch if listing else relative_paths(batch, landing)) \
            .select("path", "modification_time", "length")
        complete = checkpointed(landed.where(~files_ops.is_partial(F.col("path"))))
        jobs.parse_job(store, complete, filings, as_of, label=label)

    if listing:
        stream = _table_stream(spark, landing, LISTING_SCHEMA, max_files_per_batch)
    else:
        stream = _file_stream(spark, landing, None, max_files_per_batch)
    _run(stream, handle, checkpoint, "landing_stream")
    return store.load("companies")
