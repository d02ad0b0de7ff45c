"""Keyed updates of the stored tables from fetch outcomes and parse results.

Plain Parquet has no MERGE, so an update is a join that rewrites the table: the result
is written as a new snapshot by the jobs in ``ownerlens.plans``. Every "latest row wins"
choice is a ``max(struct(...))`` aggregate, which Spark combines map-side, so a company
delivered a million times does not pin one task.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.functions import vocab
from ownerlens.functions.text import document_kind
from ownerlens.operators.extraction import document_parse, qualifies
from ownerlens.operators.queues import parse_batch
from ownerlens.operators.sequence import max_id, with_new_ids
from ownerlens.session import written
from ownerlens.sources.state_store import change_row

# Queued paths that are sent to every task: some 100 bytes each, so about 50 MB at most.
SENT_PATHS = 500_000

COMPANY_COLUMNS = ("id", "source_id", "name", "city", "court", "register_type", "register_num",
                   "dk_downloaded", "pdf_parsed", "pdf_path", "natural_persons_count",
                   "legal_entities_count", "parsing_confidence", "is_qualified", "created_at",
                   "updated_at")


def ts(as_of: dt.datetime | str) -> Column:
    """A timestamp literal for the ``as_of`` of a run; text without a zone and naive
    datetimes are UTC, whatever the session's time zone."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- fetch outcomes
def applied_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per company, the outcome with the latest ``attempted_at``; repeats count once and,
    among distinct rows at the same time, one with a document path wins."""
    best = F.max(F.struct(
        F.col("attempted_at"), F.col("pdf_path").isNotNull().alias("has_path"),
        F.col("success"), F.col("no_gl_available"), F.col("pdf_path"), F.col("error")))
    return (outcomes.groupBy("company_id").agg(best.alias("o"))
            .select("company_id", "o.attempted_at", "o.success", "o.no_gl_available",
                    "o.pdf_path", "o.error"))


def of_stored_companies(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """The ``rows`` whose ``company_id`` is stored. Both sides are shuffled: to broadcast the ids,
    the driver would have to collect those of all companies, for every delivery again."""
    ids = companies.select(F.col("id").alias("company_id")).hint("merge")
    return rows.join(ids, "company_id", "left_semi")


def apply_fetch_outcomes(companies: DataFrame, outcomes: DataFrame,
                         as_of: dt.datetime | str) -> DataFrame:
    """Attempted companies become downloaded; the path is the outcome's path on success
    and NULL otherwise, overwriting any stored one. Other rows are unchanged."""
    o = applied_outcomes(outcomes).select(
        F.col("company_id").alias("_oid"), F.col("success").alias("_ok"),
        F.col("pdf_path").alias("_path"))
    j = companies.join(o, companies["id"] == o["_oid"], "left")
    hit = F.col("_oid").isNotNull()
    cols = {c: F.col(c) for c in COMPANY_COLUMNS}
    cols["dk_downloaded"] = F.when(hit, F.lit(True)).otherwise(F.col("dk_downloaded"))
    cols["pdf_path"] = F.when(hit, F.when(F.col("_ok") == F.lit(True), F.col("_path"))) \
        .otherwise(F.col("pdf_path"))
    cols["updated_at"] = F.when(hit, ts(as_of)).otherwise(F.col("updated_at"))
    return j.select(*[v.alias(k) for k, v in cols.items()])


def download_events(companies: DataFrame, outcomes: DataFrame,
                    as_of: dt.datetime | str) -> DataFrame:
    """One download event per stored company with an applied outcome."""
    o = of_stored_companies(applied_outcomes(outcomes), companies)
    ok = F.col("success") == F.lit(True)
    no_gl = ok & (F.col("no_gl_available") == F.lit(True))
    status = F.when(no_gl, "no_gl").when(ok, "success").otherwise("error")
    message = (F.when(no_gl, F.lit(vocab.NO_LIST_MESSAGE)).when(ok, F.lit(""))
               .otherwise(F.coalesce(F.nullif(F.col("error"), F.lit("")),
                                     F.lit(vocab.UNKNOWN_ERROR_MESSAGE))))
    return o.select("company_id", F.lit("download").alias("stage"), status.alias("status"),
                    message.alias("message"), ts(as_of).alias("created_at"))


def new_outcomes(companies: DataFrame, outcomes: DataFrame,
                 applied: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``(latest, new)``: each stored company's latest outcome so far, and those among them that
    ``applied`` (an earlier ``latest``) doesn't hold. A repeated or late delivery is not new."""
    incoming = of_stored_companies(applied_outcomes(outcomes), companies)
    if applied is None:
        return incoming, incoming
    latest = applied_outcomes(applied.unionByName(incoming))
    known = applied.select(*[F.col(c).alias(f"_{c}") for c in latest.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in latest.columns]
    return latest, latest.join(known, same, "left_anti")


def shared_document_paths(companies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(path, company) pairs of every path that two or more companies hold."""
    held = (companies.where(F.col("pdf_path").isNotNull())
            .select(F.col("pdf_path").alias("path"), F.col("id").alias("company_id"))
            .unionByName(outcomes.where((F.col("success") == F.lit(True))
                                        & F.col("pdf_path").isNotNull())
                         .select(F.col("pdf_path").alias("path"), "company_id"))
            .distinct())
    counts = held.groupBy("path").agg(F.count(F.lit(1)).alias("companies")) \
        .where(F.col("companies") >= 2)
    return held.join(counts, "path").select("path", "company_id",
                                            F.col("companies").cast("long"))


# ---------------------------------------------------------------- parsing
def landed_paths(landed_files: DataFrame) -> DataFrame:
    """The stored file paths only: the content column is never read."""
    return landed_files.select(F.col("path").alias("_landed"))


def missing_documents(companies: DataFrame, landed_files: DataFrame, limit: object = None) -> DataFrame:
    """Queued companies (the first ``limit`` by id, if given) whose document path is not a
    stored file (exact comparison)."""
    q = parse_batch(companies, limit)
    return (q.join(landed_paths(landed_files), q["pdf_path"] == F.col("_landed"), "left_anti")
            .select("id", "pdf_path"))


def queued_filings(queue: DataFrame, filings: DataFrame) -> DataFrame:
    """The filings whose ``path`` a row of ``queue`` names; no other filing is parsed.

    Up to ``SENT_PATHS`` queued companies, their paths are sent to where filings are read, so
    no filing text moves. Beyond that Spark joins the two as it sees fit.
    """
    paths = queue.select("path")
    few = len(paths.limit(SENT_PATHS + 1).select(F.lit(1)).groupBy().count().where(
        F.col("count") > SENT_PATHS).take(1)) == 0
    return filings.join(F.broadcast(paths) if few else paths, "path", "left_semi")


def parse_queue(queue: DataFrame, filings: DataFrame, max_natural: int = 2, max_legal: int = 0) -> DataFrame:
    """Parse results of the companies in ``queue`` (``company_id``, ``path``) from their filings.

    A document without a filing, or with an unsupported extension, gives no owners and
    confidence 0. Companies sharing one path share its result. Columns: those of ``queue``, then
    ``shareholders, natural_persons_count, legal_entities_count, confidence, qualified``.
    """
    parsed = document_parse(filings, max_natural, max_legal,
                            supported=document_kind(F.col("path")) != "unsupported")
    parsed = parsed.select("path", "shareholders", "natural_persons_count",
                           "legal_entities_count", "confidence", "qualified")
    j = queue.join(parsed, "path", "left")
    empty = F.array().cast(parsed.schema["shareholders"].dataType)
    nat = F.coalesce(F.col("natural_persons_count"), F.lit(0).cast("long"))
    legal = F.coalesce(F.col("legal_entities_count"), F.lit(0).cast("long"))
    return j.select(
        *queue.columns,
        F.coalesce(F.col("shareholders"), empty).alias("shareholders"),
        nat.alias("natural_persons_count"), legal.alias("legal_entities_count"),
        F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence"),
        qualifies(nat, legal, max_natural, max_legal).alias("qualified"))


def queued_parse_results(companies: DataFrame, landed_files: DataFrame, filings: DataFrame,
                         max_natural: int = 2, max_legal: int = 0, limit: object = None) -> DataFrame:
    """:func:`parse_queue` for every queued company whose document has landed; with a ``limit``
    for those among the first ``limit`` queued companies by id."""
    q = parse_batch(companies, limit)
    landed = q.join(landed_paths(landed_files), q["pdf_path"] == F.col("_landed"), "left_semi")
    queue = written(landed.select(F.col("id").alias("company_id"), F.col("pdf_path").alias("path")),
                    "parse-queue")
    return parse_queue(queue, queued_filings(queue, filings), max_natural, max_legal)


def apply_parse_results(companies: DataFrame, results: DataFrame,
                        as_of: dt.datetime | str) -> DataFrame:
    """Store counts, confidence, qualification and the parsed flag of parsed companies."""
    r = results.select(F.col("company_id").alias("_rid"), *_stored_result())
    j = companies.join(r, companies["id"] == r["_rid"], "left")
    return j.select(*_with_result(F.col("_rid").isNotNull(), as_of))


def _stored_result() -> list[Column]:
    return [F.col("natural_persons_count").alias("_nat"), F.col("legal_entities_count").alias("_legal"),
            F.col("confidence").alias("_conf"), F.col("qualified").alias("_q")]


def _with_result(hit: Column, as_of: dt.datetime | str) -> list[Column]:
    """The company columns, with the values of :func:`_stored_result` where ``hit``."""
    cols = {c: F.col(c) for c in COMPANY_COLUMNS}
    for name, value in (("pdf_parsed", F.lit(True)), ("natural_persons_count", F.col("_nat")),
                        ("legal_entities_count", F.col("_legal")), ("parsing_confidence", F.col("_conf")),
                        ("is_qualified", F.col("_q")), ("updated_at", ts(as_of))):
        cols[name] = F.when(hit, value).otherwise(F.col(name))
    return [v.alias(k) for k, v in cols.items()]


def parse_changes(results: DataFrame, as_of: dt.datetime | str, last_owner: int, last_event: int) -> DataFrame:
    """What the parse results of one bounded run change in the stored tables, in one pass: each
    company's row, its owner rows and its event, as rows of ``StateStore.commit_changes``.

    ``results`` hold each company's stored row as ``company``. New ids follow ``last_owner`` and
    ``last_event`` by company id. They are given in one task, as a run has 10,000 companies at most.
    """
    stored, numbers, changed = _change_columns(as_of)
    rows = results.select("company.*", F.col("shareholders").alias("_owners"), *_stored_result())
    return rows.select("_owners", *stored, *numbers).withColumns({
        "_owner": F.col("_owner") + last_owner, "_event": F.col("_event") + last_event}).select(changed)


@lru_cache(maxsize=1)
def _change_columns(as_of: dt.datetime | str) -> tuple[list[Column], list[Column], Column]:
    """The expressions of :func:`parse_changes`, built once for all runs."""
    by_id = Window.orderBy("id")
    owners = F.sum(F.size("_owners")).over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    numbers = [F.coalesce(owners, F.lit(0)).alias("_owner"), F.row_number().over(by_id).alias("_event")]
    log = {"id": F.col("_event"), "stage": F.lit("parse"), "status": F.lit("success"), "message": F.lit("")}
    changed = F.array(
        change_row("companies", **{c: F.col(c) for c in COMPANY_COLUMNS}),
        change_row("shareholders", company_id=F.col("id")),
        change_row("stage_log", company_id=F.col("id"), created_at=ts(as_of), **log))
    owned = F.transform("_owners", lambda o, i: change_row(
        "shareholders", id=F.col("_owner") + i + 1, company_id=F.col("id"), created_at=ts(as_of),
        **{c: o[c] for c in ("name", "share_percent", "is_natural_person", "source")}))
    return _with_result(F.lit(True), as_of), numbers, F.inline_outer(F.concat(changed, owned))


def replace_owner_rows(shareholders: DataFrame, results: DataFrame,
                       as_of: dt.datetime | str) -> DataFrame:
    """New shareholders table: parsed companies' rows are replaced by their new owners
    (ids above every stored id), all other stored rows stay exactly as stored."""
    kept = shareholders.join(results.select(F.col("company_id")), "company_id", "left_anti")
    new = results.select("company_id", F.posexplode("shareholders").alias("_pos", "o")) \
        .select("company_id", "_pos", "o.name", "o.share_percent", "o.is_natural_person",
                "o.source", ts(as_of).alias("created_at"))
    new = with_new_ids(new, max_id(shareholders), ["company_id", "_pos"]).drop("_pos")
    cols = ["id", "company_id", "name", "share_percent", "is_natural_person", "source",
            "created_at"]
    return kept.select(*cols).unionByName(new.select(*cols))


def parse_events(results: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One parse success event per parsed company."""
    return results.select("company_id", F.lit("parse").alias("stage"),
                          F.lit("success").alias("status"), F.lit("").alias("message"),
                          ts(as_of).alias("created_at"))


def _tagged_results(results: DataFrame) -> DataFrame:
    q = (F.col("natural_persons_count") <= 2) & (F.col("legal_entities_count") == 0)
    return results.select(F.lit("parsed").alias("_tag"), q.alias("_q"))


def parse_tally(results: DataFrame, missing: DataFrame) -> DataFrame:
    """Parsed and qualified in this run, and queued companies whose file is missing: one
    aggregate over both inputs."""
    rows = _tagged_results(results).unionByName(
        missing.select(F.lit("missing").alias("_tag"), F.lit(False).alias("_q")))
    return rows.agg(
        F.count_if(F.col("_tag") == "parsed").cast("long").alias("parsed"),
        F.count_if((F.col("_tag") == "parsed") & F.col("_q")).cast("long").alias("qualified"),
        F.count_if(F.col("_tag") == "missing").cast("long").alias("parse_errors"))


def stage_outcome_counts(companies: DataFrame, outcomes: DataFrame, results: DataFrame,
                         missing: DataFrame) -> DataFrame:
    """One row: fetched, no list, failed; parsed, qualified, parse errors."""
    o = of_stored_companies(applied_outcomes(outcomes), companies)
    ok = F.col("success") == F.lit(True)
    fetch = o.select(F.when(~ok, "failed").when(F.col("no_gl_available"), "no_list")
                     .otherwise("fetched").alias("_tag"), F.lit(False).alias("_q"))
    rows = fetch.unionByName(_tagged_results(results)).unionByName(
        missing.select(F.lit("missing").alias("_tag"), F.lit(False).alias("_q")))
    tag = F.col("_tag")
    return rows.agg(
        F.count_if(tag == "fetched").cast("long").alias("fetched"),
        F.count_if(tag == "no_list").cast("long").alias("no_list"),
        F.count_if(tag == "failed").cast("long").alias("failed"),
        F.count_if(tag == "parsed").cast("long").alias("parsed"),
        F.count_if((tag == "parsed") & F.col("_q")).cast("long").alias("qualified"),
        F.count_if(tag == "missing").cast("long").alias("parse_errors"))


def with_event_ids(events: DataFrame, last_id: int) -> DataFrame:
    """Give appended events the ids after ``last_id``, the largest stored one."""
    out = with_new_ids(events, last_id, ["stage", "company_id"])
    return out.select("id", "company_id", "stage", "status", "message", "created_at")


# SQL statements (DuckDB dialect, tables as views) of what the queries above return.
MISSING_DOCUMENTS_SQL = """
SELECT c.id, c.pdf_path FROM companies c
WHERE c.dk_downloaded AND NOT c.pdf_parsed AND c.pdf_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landed_files f WHERE f.path = c.pdf_path)
"""

SHARED_DOCUMENT_PATHS_SQL = """
WITH held AS (
  SELECT DISTINCT path, company_id FROM (
    SELECT pdf_path AS path, id AS company_id FROM companies WHERE pdf_path IS NOT NULL
    UNION ALL
    SELECT pdf_path, company_id FROM fetch_outcomes WHERE success AND pdf_path IS NOT NULL))
SELECT h.path, h.company_id, CAST(n.companies AS BIGINT) AS companies
FROM held h JOIN (SELECT path, count(*) AS companies FROM held GROUP BY path
                  HAVING count(*) >= 2) n USING (path)
"""

APPLY_FETCH_OUTCOMES_SQL = """
WITH o AS (
  SELECT company_id, arg_max(struct_pack(success := success, pdf_path := pdf_path),
                             struct_pack(t := attempted_at, p := pdf_path IS NOT NULL)) AS w
  FROM fetch_outcomes GROUP BY company_id)
SELECT c.id, c.source_id, c.name, c.city, c.court, c.register_type, c.register_num,
       CASE WHEN o.company_id IS NOT NULL THEN true ELSE c.dk_downloaded END AS dk_downloaded,
       c.pdf_parsed,
       CASE WHEN o.company_id IS NULL THEN c.pdf_path
            WHEN o.w.success THEN o.w.pdf_path END AS pdf_path,
       c.natural_persons_count, c.legal_entities_count, c.parsing_confidence, c.is_qualified,
       c.created_at,
       CASE WHEN o.company_id IS NOT NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00'
            ELSE c.updated_at END AS updated_at
FROM companies c LEFT JOIN o ON o.company_id = c.id
"""
