"""Batch jobs of a screening run.

Each job reads the current state from a :class:`StateStore`, computes the new tables
with the operators, and commits them as one new snapshot. Intermediate results that are
used more than once (parse results, numbered rows) are checkpointed to the shared
checkpoint folder, which also cuts their lineage so a lost executor only recomputes from
there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.operators import files as files_ops
from ownerlens.operators import imports, intake, leads, queues, repairs, updates
from ownerlens.operators.sequence import max_id
from ownerlens.sources import lists
from ownerlens.session import checkpointed, new_workspace
from ownerlens.sources.state_store import COMPANIES_SCHEMA, StateStore

# A backlog's queue by run, each company with its stored row.
QUEUE_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("company", COMPANIES_SCHEMA), T.StructField("landed", T.BooleanType()),
    T.StructField("run", T.LongType())])
FILINGS_PER_TASK = 250     # of a backlog's run, about


@dataclass
class ImportResult:
    companies: DataFrame
    list_files: DataFrame
    csv_records: DataFrame
    workbook_records: DataFrame

    def audit(self) -> DataFrame:
        """Per-file import counts."""
        return imports.import_audit(self.list_files, self.csv_records, self.workbook_records,
                                    lists.workbook_readable(self.list_files), self.companies)


def import_lists(list_files: DataFrame, companies: DataFrame, as_of: dt.datetime | str,
                 delimiter: str = ";") -> ImportResult:
    """Parse every list file and merge unseen keys into ``companies`` (not persisted)."""
    # Thousands of small lists can lie in one Parquet row group, which a single task would parse.
    list_files = list_files.repartition("path")
    # The merge, the audit and the quarantine all read the parsed records.
    csv_records = checkpointed(lists.csv_records(list_files, delimiter))
    workbook_records = checkpointed(lists.workbook_records(list_files))
    candidates = imports.list_candidates(csv_records, workbook_records, list_files)
    merged = imports.merge_companies(companies, imports.assign_ids(candidates, companies), as_of)
    return ImportResult(merged, list_files, csv_records, workbook_records)


def company_import_job(store: StateStore, list_files: DataFrame, as_of: dt.datetime | str,
                       label: str = "import", delimiter: str = ";") -> ImportResult:
    """Import every list file into the stored companies; a rerun adds nothing twice,
    because keys already stored are never inserted again. The per-file counts are stored as
    ``import_audit``, cells of records that are not valid UTF-8 as ``import_quarantine``."""
    res = import_lists(list_files, store.load("companies"), as_of, delimiter)
    bad = lists.long_rows(res.csv_records.where(F.col("valid_utf8") == F.lit(False)))
    store.commit({"companies": res.companies, "import_audit": res.audit(),
                  "import_quarantine": bad}, label)
    res.companies = store.load("companies")
    return res


def limit_outcomes(companies: DataFrame, outcomes: DataFrame, n: object) -> DataFrame:
    """Outcomes of the first ``n`` queued downloads only (all when ``n`` is None)."""
    if n is None:
        return outcomes
    batch = queues.bounded_batch(companies, "download", n).select(F.col("id").alias("company_id"))
    return outcomes.join(F.broadcast(batch), "company_id", "left_semi")


APPLIED_TABLE = "applied_outcomes"


def apply_new_outcomes(store: StateStore, outcomes: DataFrame, as_of: dt.datetime | str, label: str,
                       log_retries: bool = True) -> None:
    """Apply what is new among ``outcomes`` and log a download event for each.

    The latest applied outcome of every company is kept as a table, so the same outcomes change
    neither companies nor log, however much later they are delivered again. Without
    ``log_retries``, a company that already had an outcome gets no further event.
    """
    companies = store.load("companies")
    applied = store.load(APPLIED_TABLE) if APPLIED_TABLE in store.versions() else None
    latest, new = updates.new_outcomes(companies, outcomes, applied)
    latest, new = checkpointed(latest), checkpointed(new)
    logged = new if log_retries or applied is None else new.join(
        applied.select("company_id"), "company_id", "left_anti")
    events = updates.download_events(companies, logged, as_of)
    store.commit({"companies": updates.apply_fetch_outcomes(companies, new, as_of),
                  "stage_log": updates.with_event_ids(events, store.last_id("stage_log")),
                  APPLIED_TABLE: latest}, label)


def fetch_outcome_job(store: StateStore, outcomes: DataFrame, as_of: dt.datetime | str,
                      limit: object = None, label: str = "fetch") -> DataFrame:
    """Apply a download run's outcomes and log one download event per attempted company.
    Applying the same outcomes again, at any time, changes neither the companies nor the log."""
    queues.validate_limit(limit)
    apply_new_outcomes(store, limit_outcomes(store.load("companies"), outcomes, limit), as_of, label)
    return store.load("companies")


def document_intake_job(store: StateStore, listings: DataFrame, files: DataFrame,
                        as_of: dt.datetime | str, label: str = "intake") -> DataFrame:
    """Store the document that each fetch left in the download folder, and return what was done.

    Documents are kept by company, so companies whose documents have the same name keep one
    each. A damaged file is reported and stops nothing else. What is stored already isn't
    stored again; companies without a document are tried again in the next run.
    """
    stored = store.load("documents").where(F.col("status") == "ok").select("company_id", "source")
    open_ = listings.join(intake.chosen_sources(listings, store.load("companies")).join(
        stored, ["company_id", "source"], "left_semi").select("company_id"), "company_id", "left_anti")
    found = intake.document_intake(open_, files, store.load("companies"))
    version = store.commit({"documents": found.withColumn("stored_at", updates.ts(as_of))}, label)
    return store.load_version("documents", version).drop("stored_at")


@dataclass
class ParseResult:
    companies: DataFrame
    results: DataFrame
    tally: DataFrame


def _store_results(store: StateStore, results: DataFrame, missing: DataFrame,
                   as_of: dt.datetime | str, label: str) -> ParseResult:
    """Commit parse results: companies, their owner rows, one event each, and the tally."""
    results = checkpointed(results)
    events = updates.with_event_ids(updates.parse_events(results, as_of), store.last_id("stage_log"))
    store.commit({"companies": updates.apply_parse_results(store.load("companies"), results, as_of),
                  "shareholders": updates.replace_owner_rows(store.load("shareholders"), results, as_of),
                  "stage_log": events, "parse_tally": updates.parse_tally(results, missing)}, label)
    return ParseResult(store.load("companies"), results, store.load("parse_tally"))


def parse_job(store: StateStore, landed_files: DataFrame, filings: DataFrame,
              as_of: dt.datetime | str, label: str = "parse", limit: object = None) -> ParseResult:
    """Parse every queued document that has landed and store its results; with a ``limit``,
    those of the first ``limit`` queued companies by id. No other filing is parsed.

    Queued companies whose file is missing stay queued and get no event; they are
    counted as parse errors in the tally, which is stored as ``parse_tally``.
    """
    queues.validate_limit(limit)
    companies = store.load("companies")
    return _store_results(store, updates.queued_parse_results(companies, landed_files, filings, limit=limit),
                          updates.missing_documents(companies, landed_files, limit), as_of, label)


def parse_backlog_job(store: StateStore, landed_files: DataFrame, filings: DataFrame,
                      as_of: dt.datetime | str, n: int = 1000, runs: int | None = None,
                      label: str = "backlog") -> DataFrame:
    """Work off the parse queue by id in runs of ``n`` companies (the last takes what is left),
    each stored before the next begins; stop after ``runs`` of them, if given.

    The queue is dealt into runs once, and its filings are staged by run in one pass, so every
    filing is read once however many runs there are. A run stores only the rows it changes; the
    full tables are written once, after the last run. One row per run: its number, the smallest
    and largest id taken, and how many companies were taken, parsed, qualified, or lacked their
    document. Those stay queued and are not taken again. A job started after a stop goes on
    with what is still queued. ``parse_tally`` holds the sums over all runs.
    """
    if n is None:
        raise ValueError("a run size is required")
    queues.validate_limit(n)
    landed = updates.landed_paths(landed_files).distinct()
    companies = store.load("companies")
    dealt = queues.parse_runs(companies, n, runs)
    staged = new_workspace(store.spark, "backlog")
    (dealt.join(landed, dealt["pdf_path"] == landed["_landed"], "left").select(
        "run", F.col("id").alias("company_id"), F.col("pdf_path").alias("path"), "company",
        F.col("_landed").isNotNull().alias("landed"))
     .repartition("run").write.partitionBy("run").parquet(f"{staged}/queue"))
    # Each folder is listed once here, not in every run.
    queue = store.spark.read.schema(QUEUE_SCHEMA).parquet(f"{staged}/queue")
    present = queue.where("landed")
    parts = F.pmod(F.hash("path"), F.lit(-(-n // FILINGS_PER_TASK)))
    (updates.queued_filings(present, filings).join(present.select("run", "path").distinct(), "path")
     .repartition("run", parts).write.partitionBy("run").parquet(f"{staged}/filings"))
    fields = T.StructType([*filings.schema.fields, T.StructField("run", T.LongType())])
    own = store.spark.read.schema(fields).parquet(f"{staged}/filings")
    last_owner, last_event = max_id(store.load("shareholders")), store.last_id("stage_log")
    tallies: list[tuple] = []
    taken = queue.groupBy("run").agg(F.min("company_id"), F.max("company_id"), F.count(F.lit(1)), F.count_if("landed"))
    for run, first, last, size, found in sorted(taken.collect()):  # one row per run
        parsed = qualified = 0
        if found:
            results = updates.parse_queue(present.where(F.col("run") == run).drop("run", "landed"),
                                          own.where(F.col("run") == run).drop("run"))
            done = store.commit_changes(updates.parse_changes(results, as_of, last_owner, last_event), f"{label}:{run}")
            parsed, qualified = done["companies"]["rows"], done["companies"]["qualified"]
            last_owner, last_event = done["shareholders"]["last_id"] or last_owner, done["stage_log"]["last_id"]
        tallies.append((run, first, last, size, parsed, qualified, size - found))
    out = store.spark.createDataFrame(
        tallies, "run bigint, first_id bigint, last_id bigint, taken bigint, parsed bigint, "
                 "qualified bigint, errors bigint")
    store.commit({"companies": store.load("companies"), "shareholders": store.load("shareholders"),
                  "parse_tally": out.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
                      ("parsed", "parsed"), ("qualified", "qualified"), ("errors", "parse_errors"))])}, label)
    return out


@dataclass
class ExportResult:
    rows: DataFrame
    lines: DataFrame
    path: str
    count: int
    file: str


def leads_export_job(store: StateStore, out_dir: str, label: str = "leads",
                     earlier: DataFrame | None = None) -> ExportResult:
    """Write the qualified leads as one semicolon-separated file (header always written)
    and return its data rows in file order. Leads that one of the ``earlier`` export files
    (``path``, ``content``) lists are left out."""
    found = leads.qualified_leads(store.load("companies"), store.load("shareholders"))
    if earlier is not None:
        found = found.join(leads.exported_ids(lists.csv_ingest(earlier)), "id", "left_anti")
    ranked = leads.leads_sorted(found)
    lines = leads.leads_csv_lines(ranked)
    path = f"{out_dir.rstrip('/')}/{label}"
    # A single file in order is the feature here, so one task sorts and writes the lines.
    (lines.repartition(1).sortWithinPartitions("line_no").select("text")
     .write.mode("overwrite").option("lineSep", "\r\n").option("encoding", "UTF-8").text(path))
    rows = ranked.orderBy("rank").drop("rank")
    (file,) = ranked.sparkSession.read.text(path).inputFiles()
    return ExportResult(rows, lines, path, ranked.count(), file)


def append_events(store: StateStore, events: DataFrame, label: str = "events") -> DataFrame:
    """Append events to the stored log (stored by stage) and return the appended rows."""
    with_ids = updates.with_event_ids(events, store.last_id("stage_log"))
    version = store.commit({"stage_log": with_ids}, label)
    return store.load_version("stage_log", version)


def stats_report_job(store: StateStore, label: str = "stats") -> DataFrame:
    """Funnel statistics of the stored companies, stored as ``funnel_report``."""
    store.commit({"funnel_report": queues.stats_report(store.load("companies"))}, label)
    return store.load("funnel_report")


def failed_download_requeue(store: StateStore, as_of: dt.datetime | str,
                            label: str = "requeue") -> DataFrame:
    """Put companies whose last fetch failed back into the download queue; the log stays."""
    store.commit({"companies": repairs.requeue_failed(store.load("companies"),
                                                      store.load("stage_log"), as_of)}, label)
    return store.load("companies")


def repeated_result_repair(store: StateStore, label: str = "repair") -> DataFrame:
    """Keep only each company's latest stored parse result, so leads name each owner once."""
    store.commit({"shareholders": repairs.latest_results(store.load("shareholders"))}, label)
    return store.load("shareholders")


@dataclass
class RunResult:
    companies: DataFrame
    export: ExportResult | None
    stats: DataFrame


def screening_run(store: StateStore, list_files: DataFrame, outcomes: DataFrame,
                  landed_files: DataFrame, filings: DataFrame, as_of: dt.datetime | str,
                  out_dir: str, limit: object = None, run_id: str | None = None) -> RunResult:
    """Import, apply fetch outcomes (first ``limit`` queued companies), parse, export and
    report. Every call is a new run and takes up what is pending. To resume a run that broke
    off, give its ``run_id``: stages it has committed are skipped."""
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    queues.validate_limit(limit)
    done = store.committed_labels()
    if f"{run_id}:import" not in done:
        company_import_job(store, list_files, as_of, label=f"{run_id}:import")
    if f"{run_id}:fetch" not in done:
        fetch_outcome_job(store, outcomes, as_of, limit, label=f"{run_id}:fetch")
    if f"{run_id}:parse" not in done:
        parse_job(store, landed_files, filings, as_of, label=f"{run_id}:parse")
    export = leads_export_job(store, out_dir, label=f"{run_id}-leads")
    return RunResult(store.load("companies"), export,
                     stats_report_job(store, f"{run_id}:report"))


def retention_cleanup_job(store: StateStore, files: DataFrame, as_of: dt.datetime | str,
                          max_age_days: int = 90, dry_run: bool = False,
                          label: str = "retention") -> DataFrame:
    """Count expired files per category and, unless a dry run, commit the listing
    without them as a new ``landed_files`` snapshot. Company and owner rows are never
    touched."""
    expired = checkpointed(files_ops.retention_expired(files, as_of, max_age_days))
    summary = files_ops.retention_summary(expired)
    if not dry_run:
        store.commit({"landed_files": files_ops.retention_purge(files, expired)}, label)
    return summary
