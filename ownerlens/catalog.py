"""Runnable screening queries over a folder of tables.

Each function takes a session and a folder holding the input tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that persist state write
their snapshots below the session's checkpoint folder (``spark.checkpoint.dir``) in a
fresh workspace, seeded with the folder's stored tables, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.functions.registers import register_normalize as register_normalize_expr
from ownerlens.operators import audits as au
from ownerlens.operators import extraction as ex
from ownerlens.operators import files as fo
from ownerlens.operators import imports as im
from ownerlens.operators import intake
from ownerlens.operators import leads as ld
from ownerlens.operators import matching as mt
from ownerlens.operators import ownership as ow
from ownerlens.operators import queues as qu
from ownerlens.operators import updates as up
from ownerlens.plans import jobs
from ownerlens.session import new_workspace, read_table
from ownerlens.sources import documents, lists
from ownerlens.sources.state_store import StateStore, load_companies

# The run time of a screening run over the stored tables, after every recorded event.
AS_OF = "2025-07-01 00:00:00"
MAX_AGE_DAYS = 90
# Stored files that are earlier exports of leads.
EXPORT_FILES = r"^data/output/[^/]+\.csv$"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _filings(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "filing_texts")


def _store(spark: SparkSession, folder: str, label: str) -> StateStore:
    base = {n: _t(spark, folder, n) for n in ("companies", "shareholders", "stage_log")}
    return StateStore(spark, new_workspace(spark, label), base)


# ---------------------------------------------------------------- owner extraction
def name_clean(spark, folder):
    """Every table cell of every filing cleaned as an owner name (white space collapsed, stripped, trailing commas removed)."""
    return ex.cell_name_clean(_filings(spark, folder))


def share_normalize(spark, folder):
    """Every table cell of every filing read as a share: a percentage, else a euro amount, else NULL."""
    return ex.cell_share_normalize(_filings(spark, folder))


def name_noise_filter(spark, folder):
    """Every table cell flagged as a plausible owner name or as noise (too short, or a heading or total)."""
    return ex.cell_name_noise_filter(_filings(spark, folder))


def owner_classify(spark, folder):
    """Natural person or legal entity for every owner candidate of every filing."""
    return ex.owner_classify(_filings(spark, folder))


def table_column_detect(spark, folder):
    """Owner-name and share column of every extracted table."""
    return ex.table_column_detect(_filings(spark, folder))


def table_owners(spark, folder):
    """Owner rows with shares from every extracted table."""
    return ex.table_owners(_filings(spark, folder))


def text_owners(spark, folder):
    """Owner rows from the five layouts of digital filing text."""
    return ex.text_owners(_filings(spark, folder))


def scan_owners(spark, folder):
    """Owner rows from the two surname-first layouts of scanned filings."""
    return ex.scan_owners(_filings(spark, folder))


def layout_union(spark, folder):
    """All text-layout owner rows of each filing in layout order, then match order."""
    return ex.layout_union(_filings(spark, folder))


def table_else_text(spark, folder):
    """Per filing, its table owners if any survive, else its text-layout owners."""
    return ex.table_else_text(_filings(spark, folder))


def owner_dedup(spark, folder):
    """Per filing, the first candidate of each owner (names compared without case and outer space)."""
    return ex.owner_dedup(_filings(spark, folder))


def owner_counts(spark, folder):
    """Natural-person and legal-entity owner counts of every filing."""
    return ex.owner_counts(_filings(spark, folder))


def parse_confidence(spark, folder):
    """Reliability score of every filing's extraction, to sort out results that need review."""
    return ex.parse_confidence(_filings(spark, folder))


def qualify_companies(spark, folder):
    """Whether each filing's owners meet the lead criteria (at most two natural persons, no legal entity)."""
    return ex.qualify_companies(_filings(spark, folder))


def document_parse(spark, folder):
    """One complete parse result per decoded filing, failures and empty documents included."""
    return ex.document_parse(_filings(spark, folder))


# ---------------------------------------------------------------- files
def document_scan(spark, folder):
    """Every stored file labelled by extension as a PDF, a scan or unsupported."""
    return fo.document_scan(_t(spark, folder, "landed_files"))


def archive_unpack(spark, folder):
    """The one document held by each downloaded ZIP archive, or why there is none."""
    return documents.archive_unpack(_t(spark, folder, "landed_files"))


def pdf_decode(spark, folder):
    """Text and tables of every stored PDF, with a status per file."""
    return documents.pdf_decode(_t(spark, folder, "landed_files"))


def scan_ocr(spark, folder):
    """Recognised text of every stored scan, with a status per file."""
    return documents.scan_ocr(_t(spark, folder, "landed_files"))


def pdf_magic_check(spark, folder):
    """Whether each stored file starts with the PDF signature (advisory)."""
    return fo.pdf_magic_check(_t(spark, folder, "landed_files"))


def file_pseudonym(spark, folder):
    """A short pseudonym per stored file for audit output that must not show file names."""
    return fo.file_pseudonyms(_t(spark, folder, "landed_files"))


def new_files(spark, folder):
    """Files that appeared in the download folder during each fetch, partial downloads excluded."""
    return fo.new_files(_t(spark, folder, "download_listings"))


def newest_landed_file(spark, folder):
    """Per fetch, the newest landed file: the document taken for the company."""
    return fo.newest_landed_file(_t(spark, folder, "download_listings"))


def retention_expired(spark, folder):
    """Stored files past their category's retention limit."""
    return fo.retention_expired(_t(spark, folder, "landed_files"), AS_OF, MAX_AGE_DAYS)


def retention_summary(spark, folder):
    """Expired-file counts per retention category and in total."""
    return fo.retention_summary(retention_expired(spark, folder))


def retention_purge(spark, folder):
    """Removes expired files from the stored listing (a new snapshot) and returns what remains."""
    files = _t(spark, folder, "landed_files")
    store = StateStore(spark, new_workspace(spark, "retention"), {"landed_files": files})
    jobs.retention_cleanup_job(store, files, AS_OF, MAX_AGE_DAYS, dry_run=False)
    return store.load("landed_files")


def retention_cleanup_job(spark, folder):
    """Age-based cleanup: commits the purged listing and reports counts per category."""
    files = _t(spark, folder, "landed_files")
    store = StateStore(spark, new_workspace(spark, "retention"), {"landed_files": files})
    return jobs.retention_cleanup_job(store, files, AS_OF, MAX_AGE_DAYS, dry_run=False)


# ---------------------------------------------------------------- company lists
def csv_ingest(spark, folder):
    """Every company-list CSV file as long rows of record, header and raw cell text."""
    return lists.csv_ingest(_t(spark, folder, "list_files"))


def workbook_ingest(spark, folder):
    """The first sheet of every company-list workbook as long rows."""
    return lists.workbook_ingest(_t(spark, folder, "list_files"))


def header_aliases(spark, folder):
    """Name, city, court, register text and source id of every CSV record, by header aliases."""
    return im.header_aliases(lists.csv_records(_t(spark, folder, "list_files")))


def csv_normalize(spark, folder):
    """Company candidates from CSV records: register parsed, court derived, nameless rows dropped."""
    return im.csv_normalize(header_aliases(spark, folder))


def workbook_normalize(spark, folder):
    """Company candidates from workbook records by exact headers."""
    return im.workbook_normalize(lists.workbook_records(_t(spark, folder, "list_files")))


def _candidates(spark, folder):
    files = _t(spark, folder, "list_files")
    return im.list_candidates(lists.csv_records(files), lists.workbook_records(files), files)


def company_import(spark, folder):
    """All company candidates of all list files in arrival order."""
    return im.company_import(csv_normalize(spark, folder), workbook_normalize(spark, folder),
                             _t(spark, folder, "list_files"))


def company_insert_new(spark, folder):
    """Inserts every unseen key once into a new companies snapshot and returns, per
    candidate record, the company id it resolves to and whether it created the company."""
    stored = _t(spark, folder, "companies")
    candidates = _candidates(spark, folder)
    store = StateStore(spark, new_workspace(spark, "insert"), {"companies": stored})
    ids = im.assign_ids(candidates, stored)
    store.commit({"companies": im.merge_companies(stored, ids, AS_OF)}, "insert")
    return im.company_insert_new(candidates, stored, ids)


def assign_ids(spark, folder):
    """Ids for companies not yet stored, growing in arrival order."""
    return im.assign_ids(_candidates(spark, folder), _t(spark, folder, "companies")) \
        .select("name", "register_num", "id")


def register_normalize(spark, folder):
    """Register type, number and court parsed from the free text of every list record."""
    csv = header_aliases(spark, folder).select("path", "row_pos", "register_raw", "city")
    wb = im.workbook_fields(lists.workbook_records(_t(spark, folder, "list_files"))).select(
        "path", "row_pos", "register_raw", "city")
    both = csv.unionByName(wb)
    r = register_normalize_expr(F.coalesce("register_raw", F.lit("")),
                                F.coalesce("city", F.lit("")))
    return both.select("path", F.col("row_pos").cast("long"),
                       r["register_type"].alias("register_type"), r["number"].alias("number"),
                       r["court"].alias("court"))


def import_audit(spark, folder):
    """Per list file: readable, imported, skipped and quarantined record counts."""
    res = jobs.import_lists(_t(spark, folder, "list_files"), _t(spark, folder, "companies"), AS_OF)
    return res.audit()


def state_tables(spark, folder):
    """Saves the stored tables with fixed schemas and loads the companies table back."""
    store = StateStore(spark, new_workspace(spark, "state"))
    store.commit({n: _t(spark, folder, n) for n in ("companies", "shareholders", "stage_log")},
                 "save")
    return load_companies(store.load("companies"))


def company_import_job(spark, folder):
    """Imports every list file into the stored companies; a rerun adds nothing twice."""
    store = _store(spark, folder, "import")
    return jobs.company_import_job(store, _t(spark, folder, "list_files"), AS_OF).companies


# ---------------------------------------------------------------- queues, stats, leads
def pending_downloads(spark, folder):
    """The download queue: companies with a register number not yet attempted."""
    return qu.pending_downloads(_t(spark, folder, "companies"))


def pending_parsing(spark, folder):
    """The parse queue: attempted companies with a document path, not yet parsed."""
    return qu.pending_parsing(_t(spark, folder, "companies"))


def bounded_batch(spark, folder):
    """The ids of both work queues (the first n by id when a limit is given)."""
    c = _t(spark, folder, "companies")
    return qu.bounded_batch(c, "download").unionByName(qu.bounded_batch(c, "parse"))


def download_schedule(spark, folder):
    """The download queue planned as hourly runs of fetches with start offsets."""
    return qu.download_schedule(_t(spark, folder, "companies"))


def low_confidence_review(spark, folder):
    """Parsed companies whose confidence is low enough for a manual check."""
    return qu.low_confidence_review(_t(spark, folder, "companies"))


def funnel_stats(spark, folder):
    """Funnel counts over the stored companies."""
    return qu.funnel_stats(_t(spark, folder, "companies"))


def funnel_rates_eta(spark, folder):
    """Funnel percentages and the remaining download time."""
    return qu.funnel_rates_eta(_t(spark, folder, "companies"))


def stats_report_job(spark, folder):
    """Funnel counts, percentages and backlog estimate in one row."""
    return jobs.stats_report_job(_store(spark, folder, "stats"))


def owner_name_list(spark, folder):
    """Per company, its natural owners' names joined in stored order."""
    return ld.owner_name_list_all(_t(spark, folder, "companies"), _t(spark, folder, "shareholders"))


def qualified_leads(spark, folder):
    """The screening result: qualified companies with their natural owners' names."""
    return ld.qualified_leads(_t(spark, folder, "companies"), _t(spark, folder, "shareholders"))


def leads_sorted(spark, folder):
    """Qualified leads ranked by company name in code-point order."""
    return ld.leads_sorted(qualified_leads(spark, folder))


def leads_csv_sink(spark, folder):
    """Writes the leads file and returns its text lines, header first."""
    store = _store(spark, folder, "leads")
    return jobs.leads_export_job(store, f"{store.root}/exports").lines


def leads_export_job(spark, folder):
    """Writes the leads file and returns its data rows."""
    store = _store(spark, folder, "leads")
    return jobs.leads_export_job(store, f"{store.root}/exports").rows


# ---------------------------------------------------------------- updates and events
def apply_fetch_outcomes(spark, folder):
    """Companies updated by the latest fetch outcome of each attempted company."""
    return up.apply_fetch_outcomes(_t(spark, folder, "companies"),
                                   _t(spark, folder, "fetch_outcomes"), AS_OF)


def fetch_outcome_job(spark, folder):
    """Records a download run: updates companies and logs one event per attempted company."""
    return jobs.fetch_outcome_job(_store(spark, folder, "fetch"),
                                  _t(spark, folder, "fetch_outcomes"), AS_OF)


def document_intake_job(spark, folder):
    """Stores the document that each fetch left in the download folder and reports what failed."""
    return jobs.document_intake_job(_store(spark, folder, "intake"), _t(spark, folder, "download_listings"),
                                    _t(spark, folder, "downloaded_files"), AS_OF)


def fetched_filing_screening(spark, folder):
    """From raw downloads to a verdict: each fetched PDF is stored, decoded and searched for owners."""
    return intake.screen_documents(document_intake_job(spark, folder))


def _parsed(spark, folder):
    store = _store(spark, folder, "parse")
    res = jobs.parse_job(store, _t(spark, folder, "landed_files"), _filings(spark, folder), AS_OF)
    return store, res


def parse_job(spark, folder):
    """Parses every queued document that has landed and stores counts, confidence and owners."""
    return _parsed(spark, folder)[1].companies


def apply_parse_results(spark, folder):
    """The shareholders table after a parse run replaced the owner rows of parsed companies."""
    return _parsed(spark, folder)[0].load("shareholders")


def missing_documents(spark, folder):
    """Queued companies whose document file is not in storage."""
    return up.missing_documents(_t(spark, folder, "companies"), _t(spark, folder, "landed_files"))


def _appended_events(spark, folder):
    c = _t(spark, folder, "companies")
    outcomes = _t(spark, folder, "fetch_outcomes")
    downloads = up.download_events(c, outcomes, AS_OF)
    fetched = up.apply_fetch_outcomes(c, outcomes, AS_OF)
    results = up.queued_parse_results(fetched, _t(spark, folder, "landed_files"), _filings(spark, folder))
    events = downloads.unionByName(up.parse_events(results, AS_OF))
    return jobs.append_events(_store(spark, folder, "events"), events)


def event_log(spark, folder):
    """Appends a run's log events (one per attempted download, then one per company parsed
    after the fetches) to the stored log and returns them."""
    return _appended_events(spark, folder).select("company_id", "stage", "status", "message",
                                                  "created_at")


def event_log_ids(spark, folder):
    """Ids of a run's log events: they continue the stored ids, downloads before parses and
    each by company id."""
    return _appended_events(spark, folder).select("company_id", "stage", "id")


def stage_outcome_counts(spark, folder):
    """Per-run tally of fetch and parse outcomes."""
    c = _t(spark, folder, "companies")
    landed = _t(spark, folder, "landed_files")
    results = up.queued_parse_results(c, landed, _filings(spark, folder))
    return up.stage_outcome_counts(c, _t(spark, folder, "fetch_outcomes"), results,
                                   up.missing_documents(c, landed))


def shared_document_paths(spark, folder):
    """Companies whose document path another company also holds."""
    return up.shared_document_paths(_t(spark, folder, "companies"),
                                    _t(spark, folder, "fetch_outcomes"))


def screening_run(spark, folder):
    """End-to-end run: import, fetch outcomes, parse, export and statistics."""
    store = _store(spark, folder, "run")
    res = jobs.screening_run(store, _t(spark, folder, "list_files"),
                             _t(spark, folder, "fetch_outcomes"), _t(spark, folder, "landed_files"),
                             _filings(spark, folder), AS_OF, f"{store.root}/exports")
    return res.companies


def parse_backlog_job(spark, folder):
    """Works off the parse queue in runs of 1,000 companies, with a tally per run."""
    return jobs.parse_backlog_job(_store(spark, folder, "backlog"), _t(spark, folder, "landed_files"),
                                  _filings(spark, folder), AS_OF)


def new_leads_export_job(spark, folder):
    """Writes and returns only those leads that no earlier export file lists."""
    store = _store(spark, folder, "leads")
    earlier = _t(spark, folder, "landed_files").where(F.col("path").rlike(EXPORT_FILES))
    return jobs.leads_export_job(store, f"{store.root}/exports", earlier=earlier).rows


def failed_download_requeue(spark, folder):
    """Companies whose last fetch failed return to the download queue."""
    return jobs.failed_download_requeue(_store(spark, folder, "requeue"), AS_OF)


def repeated_result_repair(spark, folder):
    """Removes owner rows of parse results that a later result of the company replaced."""
    return jobs.repeated_result_repair(_store(spark, folder, "repair"))


# ---------------------------------------------------------------- ownership and audits
def lead_owner_groups(spark, folder):
    """Qualified leads that the same natural owners connect, so that each circle is approached once."""
    return ow.lead_owner_groups(_t(spark, folder, "companies"), _t(spark, folder, "shareholders"))


def ownership_look_through(spark, folder):
    """Parsed companies judged by the persons behind their corporate owners."""
    return ow.ownership_look_through(_t(spark, folder, "companies"), _t(spark, folder, "shareholders"))


def list_yield_report(spark, folder):
    """How far the companies of each delivered list have come in the screening."""
    return au.list_yield_report(_t(spark, folder, "list_files"), _candidates(spark, folder),
                                _t(spark, folder, "companies"))


def stored_state_audit(spark, folder):
    """Companies whose stored flags, results, owner rows and events contradict each other."""
    return au.stored_state_audit(*(_t(spark, folder, t) for t in ("companies", "shareholders", "stage_log")))


# ---------------------------------------------------------------- registers and matching
def register_key_split(spark, folder):
    """Type, digits and suffix of every stored register number, for the register search."""
    return mt.register_key_table(_t(spark, folder, "companies"))


def city_to_court(spark, folder):
    """Register court of every company city."""
    return mt.city_courts(_t(spark, folder, "companies"))


def court_to_state(spark, folder):
    """Federal states to search for every court."""
    return mt.court_to_state(_t(spark, folder, "companies"))


def court_directory_match(spark, folder):
    """The register site's directory entry for every company court."""
    return mt.court_directory_match(_t(spark, folder, "companies"),
                                    _t(spark, folder, "court_directory"))


def best_search_result(spark, folder):
    """Per fetched company, the register search hit to open."""
    return mt.best_search_result(_t(spark, folder, "search_results"), _t(spark, folder, "companies"))


def best_list_entry(spark, folder):
    """Per fetched company, the filed shareholder list to download."""
    return mt.best_list_entry(_t(spark, folder, "document_entries"))


def search_request_build(spark, folder):
    """The register search request of every queued company."""
    return mt.search_request_build(_t(spark, folder, "companies"),
                                   _t(spark, folder, "court_directory"))


def fetch_target_choice(spark, folder):
    """Chosen hit and list entry per company, and whether both exist."""
    return mt.fetch_target_choice(_t(spark, folder, "search_results"),
                                  _t(spark, folder, "document_entries"),
                                  _t(spark, folder, "companies"))


def document_key(spark, folder):
    """A safe storage file name per company, or why none can be made."""
    return mt.document_keys(_t(spark, folder, "companies"))
