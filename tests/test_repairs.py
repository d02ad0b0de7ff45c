"""Parsing in batches, repairs of the stored tables, and exports of new leads.

All companies, owners, events and files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ownerlens.operators import queues, repairs, updates
from ownerlens.plans import jobs
from ownerlens.session import read_table
from ownerlens.sources.state_store import SCHEMAS, StateStore

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
FILINGS_SCHEMA = ("path string, company_id bigint, kind string, text string, "
                  "tables array<array<array<string>>>, decode_status string")


def _company(i, downloaded=True, path=None, qualified=None):
    return (i, f"S{i}", f"Firma {i}", "Berlin", "Berlin", "HRB", f"HRB {i}", downloaded,
            qualified is not None, path, None, None, None, qualified, T0, T0)


def _store(spark, tmp_path, companies, **tables):
    base = {"companies": spark.createDataFrame(companies, SCHEMAS["companies"])}
    base |= {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()}
    return StateStore(spark, str(tmp_path / "state"), base)


def test_rounding_uses_the_exact_binary_value(spark):
    cases = {6.25: 6.2, 6.75: 6.8, 0.15: 0.1, 0.45: 0.5, 0.25: 0.2, 0.0: 0.0, 0.05: 0.1,
             99.95: 100.0, 100.0: 100.0, 33.333333333333336: 33.3, 0.3: 0.3, 1234567.35: 1234567.4}
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    got = {r["x"]: r["y"] for r in df.select("x", queues.round_tenth(F.col("x")).alias("y")).collect()}
    assert got == {x: round(x, 1) for x in cases} == cases


def test_only_companies_whose_last_fetch_failed_are_requeued(spark, tmp_path):
    log = [(1, 1, "download", "success", "", T1), (2, 1, "download", "error", "x", T0),
           (3, 2, "download", "error", "x", T0), (4, 2, "download", "no_gl", "", T0),
           (5, 3, "download", "error", "x", T0), (6, 4, "parse", "error", "x", T0),
           (7, 99, "download", "error", "x", T0)]
    store = _store(spark, tmp_path, [_company(1), _company(2), _company(3, path="a.pdf"),
                                     _company(4), _company(5)], stage_log=log)
    out = jobs.failed_download_requeue(store, AS_OF)
    assert {r["id"]: r["dk_downloaded"] for r in out.collect()} == \
        {1: False, 2: True, 3: True, 4: True, 5: True}
    assert [r["id"] for r in queues.pending_downloads(out).collect()] == [1]
    changed = {r["id"] for r in out.where(F.col("updated_at") != F.lit(T0)).collect()}
    assert changed == {1}
    again = jobs.failed_download_requeue(store, AS_OF + dt.timedelta(days=1))
    assert sorted(again.collect()) == sorted(out.collect())


def test_only_the_latest_stored_result_stays(spark):
    rows = [(1, 1, "Ada Beispiel", None, True, "table", T0), (2, 1, "Ada Beispiel", None, True, "table", T1),
            (3, 1, "Ada Beispiel", None, True, "table", T1), (4, 2, "Bo Beispiel", None, True, "table", T0)]
    df = spark.createDataFrame(rows, SCHEMAS["shareholders"])
    once = repairs.latest_results(df)
    assert sorted(r["id"] for r in once.collect()) == [2, 3, 4]
    assert repairs.latest_results(once).count() == 3


def _backlog(spark, tmp_path, name):
    store = _store(spark, tmp_path / name, [_company(i, path=f"{i}.pdf") for i in (7, 2, 4, 9, 5)])
    landed = spark.createDataFrame([(f"{i}.pdf", T0, 1, bytearray(b"x")) for i in (2, 5, 7, 9)],
                                   FILES_SCHEMA)
    filings = spark.createDataFrame(
        [(f"{i}.pdf", i, "pdf", "1. Ada Beispiel, geb. 01.01.1980", [], "ok") for i in (2, 5, 7)],
        FILINGS_SCHEMA)
    return store, landed, filings


def test_backlog_in_runs_equals_one_parse(spark, tmp_path):
    store, landed, filings = _backlog(spark, tmp_path, "runs")
    out = jobs.parse_backlog_job(store, landed, filings, AS_OF, n=2)
    # Company 4's document is missing: it uses up a place and stays queued.
    assert [tuple(r) for r in out.orderBy("run").collect()] == \
        [(1, 2, 4, 2, 1, 1, 1), (2, 5, 7, 2, 2, 2, 0), (3, 9, 9, 1, 1, 1, 0)]
    whole, landed, filings = _backlog(spark, tmp_path, "whole")
    jobs.parse_job(whole, landed, filings, AS_OF)
    for table in ("companies", "shareholders"):
        one, other = (sorted(map(str, s.load(table).drop("id").collect())) for s in (store, whole))
        assert one == other
    assert store.load("stage_log").count() == 4
    with pytest.raises(ValueError):
        jobs.parse_backlog_job(store, landed, filings, AS_OF, n=0)


def test_parse_limit_takes_the_first_ids(spark, tmp_path):
    store, landed, filings = _backlog(spark, tmp_path, "limit")
    with pytest.raises(ValueError):
        jobs.parse_job(store, landed, filings, AS_OF, limit=10_001)
    assert store.entries() == []
    res = jobs.parse_job(store, landed, filings, AS_OF, limit=3)
    assert sorted(r["id"] for r in res.companies.where("pdf_parsed").collect()) == [2, 5]
    assert tuple(res.tally.first()) == (2, 2, 1)


def test_only_leads_that_no_export_lists_are_written(spark, tmp_path):
    store = _store(spark, tmp_path, [_company(i, path="a.pdf", qualified=True) for i in (1, 2, 3)])
    text = '﻿ID;Firma;Ort\r\n2;"Firma; ""zwei""\r\n3";Berlin\r\nx1;Firma 1;Berlin\r\n'
    other = "Name;Ort\r\n1;Berlin\r\n"
    earlier = spark.createDataFrame(
        [(p, T0, 1, bytearray(t.encode())) for p, t in (("a.csv", text), ("b.csv", other), ("c.csv", ""))],
        FILES_SCHEMA)
    out = jobs.leads_export_job(store, str(tmp_path / "out"), earlier=earlier)
    assert [r["id"] for r in out.rows.collect()] == [1, 3]
    written = spark.read.format("binaryFile").load(out.file).select("path", "modificationTime", "length",
                                                                    "content").toDF(*earlier.columns)
    again = jobs.leads_export_job(store, str(tmp_path / "out"), "second", earlier.union(written))
    assert again.count == 0 and again.lines.count() == 1


def test_import_stores_its_counts_and_quarantine(spark, tmp_path):
    content = "Firma;Ort;Registernummer\nAlpha GmbH;Berlin;HRB 1\n;Bonn;HRB 2\n".encode() \
        + "Größe GmbH;Köln;HRB 3\n".encode("latin-1")
    files = spark.createDataFrame([("a.csv", T0, len(content), bytearray(content))], FILES_SCHEMA)
    store = _store(spark, tmp_path, [])
    jobs.company_import_job(store, files, AS_OF)
    assert tuple(store.load("import_audit").first()) == ("a.csv", True, 1, 1, 1, 0)
    assert {r["header"] for r in store.load("import_quarantine").collect()} == \
        {"firma", "ort", "registernummer"}


def test_parsing_shuffles_no_filing_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = updates.queued_parse_results(*(read_table(spark, folder, n) for n in
                                            ("companies", "landed_files", "filing_texts")))
        formatted = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", formatted)
    assert inputs and not any(re.search(r"\b(text|tables)#", i) for i in inputs)
