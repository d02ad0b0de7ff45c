"""Runs touch only what is pending. All companies, filings and files are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ownerlens.operators import updates
from ownerlens.plans import jobs
from ownerlens.sources.state_store import SCHEMAS, StateStore
from ownerlens.streaming import jobs as streams

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
QUEUED = range(10)


def company(i, queued=True):
    return (i, f"S{i}", f"Firma {i}", "Berlin", "Berlin", "HRB", f"HRB {i}", queued, False, f"{i}.pdf" if queued else None,
            None, None, None, None, T0, T0)


@pytest.fixture
def parsed(monkeypatch):
    """How many filings each parse was given."""
    counts = []
    parse = updates.document_parse

    def counted(filings, *args, **kwargs):
        counts.append(filings.count())
        return parse(filings, *args, **kwargs)
    monkeypatch.setattr(updates, "document_parse", counted)
    return counts


@pytest.fixture
def tables(spark, tmp_path):
    companies = [company(i, i in QUEUED) for i in range(30)]
    store = StateStore(spark, str(tmp_path / "state"), {"companies": spark.createDataFrame(companies, SCHEMAS["companies"])})
    landed = spark.createDataFrame([(f"{i}.pdf", T0, 1) for i in range(500)], streams.LISTING_SCHEMA)
    filings = spark.createDataFrame(
        [(f"{i}.pdf", i, "pdf", "1. Ada Beispiel, geb. 01.01.1980", [], "ok") for i in range(500)],
        "path string, company_id bigint, kind string, text string, tables array<array<array<string>>>, decode_status string")
    return store, landed, filings


@pytest.mark.parametrize("sent", [updates.SENT_PATHS, 3])
def test_a_run_parses_only_queued_filings(tables, parsed, monkeypatch, sent):
    monkeypatch.setattr(updates, "SENT_PATHS", sent)
    store, landed, filings = tables
    assert jobs.parse_job(store, landed, filings, AS_OF).companies.where("pdf_parsed").count() == 10
    jobs.parse_job(store, landed, filings, AS_OF, "again")
    assert parsed == [10, 0]


def test_a_stream_parses_only_queued_filings(spark, tables, parsed, tmp_path):
    store, landed, filings = tables
    feed = str(tmp_path / "feed")
    landed.where("path < '4'").coalesce(1).write.parquet(f"{feed}/p0")
    landed.where("path >= '4'").coalesce(1).write.parquet(f"{feed}/p1")
    out = streams.landing_stream(spark, store, feed + "/*", filings, str(tmp_path / "ck"), AS_OF, 1, listing=True)
    assert out.where("pdf_parsed").count() == 10 and sum(parsed) == 10 and len(parsed) == 2


def test_a_backlog_reads_each_filing_once(tables, parsed):
    store, landed, filings = tables
    out = jobs.parse_backlog_job(store, landed, filings, AS_OF, n=4)
    assert sorted(r.taken for r in out.collect()) == [2, 4, 4] and parsed == [4, 4, 2]


def test_outcomes_count_once_whenever_they_arrive(spark, tables):
    store, landed, filings = tables
    schema = ("company_id bigint, attempted_at timestamp, success boolean, pdf_path string, error string, "
              "no_gl_available boolean")
    rows = [(20, T0, True, "20.pdf", None, False), (21, T0, False, None, "x", False), (999, T0, True, "9.pdf", None, False)]
    first = jobs.fetch_outcome_job(store, spark.createDataFrame(rows, schema), AS_OF, label="a")
    again = jobs.fetch_outcome_job(store, spark.createDataFrame(rows + rows[:1], schema), AS_OF + DAY, label="b")
    assert sorted(first.collect()) == sorted(again.collect())
    assert store.load("stage_log").count() == 2
    # A later attempt is news, an earlier one is not.
    retry = [(21, T0 + DAY, True, "21.pdf", None, False), (20, T0 - DAY, False, None, "late", False)]
    after = jobs.fetch_outcome_job(store, spark.createDataFrame(retry, schema), AS_OF + DAY, label="c")
    assert {r.id: r.pdf_path for r in after.where("id in (20, 21)").collect()} == {20: "20.pdf", 21: "21.pdf"}
    assert sorted(r.id for r in store.load("stage_log").collect()) == [1, 2, 3]


def test_the_log_is_read_in_one_scan(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    sizes = []
    for i in range(4):
        jobs.append_events(store, spark.createDataFrame(
            [(i, "parse", "success", "", T0)] if i != 2 else [],
            "company_id long, stage string, status string, message string, created_at timestamp"), str(i))
        sizes.append(store.load("stage_log")._jdf.queryExecution().executedPlan().toString().count("FileScan"))
    assert sizes == [1, 1, 1, 1]
    assert sorted(tuple(r)[:2] for r in StateStore(spark, str(tmp_path)).load("stage_log").collect()) == [(1, 0), (2, 1), (3, 3)]


def test_a_backlog_stopped_midway_goes_on(spark, tables, monkeypatch, tmp_path):
    store, landed, filings = tables
    parse, runs = updates.parse_queue, []

    def stops(*args):
        runs.append(1)
        if len(runs) == 3:
            raise KeyboardInterrupt
        return parse(*args)
    monkeypatch.setattr(updates, "parse_queue", stops)
    with pytest.raises(KeyboardInterrupt):
        jobs.parse_backlog_job(store, landed, filings, AS_OF, n=4)
    # Every finished run is stored, by the rows that it changed only.
    again = StateStore(spark, store.root, store.base)
    assert not (tmp_path / "state" / "companies").exists()
    assert sorted(r.id for r in again.load("companies").where("pdf_parsed").collect()) == list(range(8))
    assert again.load("companies").count() == 30
    for table in ("shareholders", "stage_log"):
        assert sorted((r.id, r.company_id) for r in again.load(table).collect()) == [(i + 1, i) for i in range(8)]
    out = jobs.parse_backlog_job(again, landed, filings, AS_OF, n=4, label="on")
    assert [(r.first_id, r.last_id, r.parsed) for r in out.collect()] == [(8, 9, 2)]
    assert len(list((tmp_path / "state" / "companies").iterdir())) == 1
    for table in ("shareholders", "stage_log"):
        assert sorted((r.id, r.company_id) for r in again.load(table).collect()) == [(i + 1, i) for i in range(10)]
