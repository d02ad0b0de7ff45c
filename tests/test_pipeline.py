"""Queues, keyed updates, jobs, rankings, files and streams.

Companies, outcomes, files and archives in these tests are made up for the test,
including the deliberately corrupt archive bytes.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ownerlens.functions.text import document_key, starts_with_pdf_magic
from ownerlens.operators import matching as mt
from ownerlens.operators import queues as qu
from ownerlens.operators import updates as up
from ownerlens.plans import jobs
from ownerlens.session import read_table
from ownerlens.sources.state_store import SCHEMAS, StateStore
from ownerlens.streaming import jobs as streams

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
OUTCOME_SCHEMA = ("company_id bigint, attempted_at timestamp, success boolean, pdf_path string, "
                  "error string, no_gl_available boolean")


def company(i, name, reg="HRB 1", downloaded=False, parsed=False, path=None, qualified=None,
            natural=None, conf=None):
    return (i, f"S{i}", name, "Berlin", "Berlin (Charlottenburg)", reg.split(" ")[0] if reg else "",
            reg, downloaded, parsed, path, natural, 0 if natural is not None else None, conf,
            qualified, T0, T0)


def companies(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["companies"])


@pytest.mark.parametrize("n", [-1, 0, "five", 10001, 2.5, True])
def test_bounded_batch_rejects_bad_limits(spark, n):
    c = companies(spark, [company(1, "A")])
    with pytest.raises(ValueError):
        qu.bounded_batch(c, "download", n)


def test_queues_and_batch(spark):
    c = companies(spark, [company(3, "A"), company(1, "B", reg=""), company(2, "C", downloaded=True),
                          company(4, "D", downloaded=True, path="p"),
                          company(5, "E", downloaded=True, path=None), company(6, "F")])
    assert [r["id"] for r in qu.pending_downloads(c).orderBy("id").collect()] == [3, 6]
    assert [r["id"] for r in qu.pending_parsing(c).collect()] == [4]
    assert [r["id"] for r in qu.bounded_batch(c, "download", 1).collect()] == [3]
    assert qu.bounded_batch(c, "download", 10000).count() == 2
    sched = qu.download_schedule(c, 1).orderBy("id").collect()
    assert [(r["id"], r["rank"], r["run"], r["offset_seconds"]) for r in sched] == \
        [(3, 1, 1, 0), (6, 2, 2, 65)]


def test_fetch_outcomes_latest_wins_and_path_rules(spark):
    c = companies(spark, [company(1, "A"), company(2, "B"), company(3, "C"),
                          company(4, "D", downloaded=True, path="old")])
    o = spark.createDataFrame([
        (1, T0, True, "a.pdf", None, False), (1, T0, True, "a.pdf", None, False),
        (2, T0, True, None, None, True),
        (3, T0, False, None, "Timeout", False), (3, T0 - dt.timedelta(days=9), True, "late.pdf", None, False),
        (4, T0, False, "x.pdf", None, False), (99, T0, True, "z.pdf", None, False)], OUTCOME_SCHEMA)
    got = {r["id"]: (r["dk_downloaded"], r["pdf_path"])
           for r in up.apply_fetch_outcomes(c, o, AS_OF).collect()}
    assert got == {1: (True, "a.pdf"), 2: (True, None), 3: (True, None), 4: (True, None)}
    ev = {r["company_id"]: (r["status"], r["message"])
          for r in up.download_events(c, o, AS_OF).collect()}
    assert ev == {1: ("success", ""), 2: ("no_gl", "Keine Gesellschafterliste verfuegbar"),
                  3: ("error", "Timeout"), 4: ("error", "Unbekannter Fehler")}


def test_stored_ids_are_not_collected_for_outcomes(spark):
    """However few companies are stored, their ids don't pass through the driver."""
    companies = spark.range(1, 100)
    outcomes = spark.range(0, 5).selectExpr(
        "id AS company_id", "timestamp'2025-01-01' AS attempted_at", "true AS success", "'a.pdf' AS pdf_path",
        "string(NULL) AS error", "false AS no_gl_available")
    for df in (up.download_events(companies, outcomes, AS_OF), up.new_outcomes(companies, outcomes, None)[0]):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["company_id"] for r in df.collect()) == [1, 2, 3, 4]


def test_a_whole_run_and_a_second_one_a_day_later(spark, tmp_path):
    """One lead, one company with a corporate owner, one failed fetch, one without a number."""
    text = ("Firma;Ort;Registernummer\nZinnober Druck GmbH;Ulm;HRB 52\nMoorhof Torf GmbH;Kiel;HRB 9 K\n"
            "Quell & Sohn KG;Jena;HRA 3\nStille Post GbR;Jena;\n")
    lf = spark.createDataFrame([("in/mai.csv", T0, len(text), bytearray(text.encode()))], FILES_SCHEMA)
    o = spark.createDataFrame([(1, T0, True, "data/pdfs/z.pdf", None, False), (2, T0, True, "data/pdfs/m.pdf", None, False),
                               (3, T0, False, None, "timeout", False)], OUTCOME_SCHEMA)
    landed = spark.createDataFrame([(f"data/pdfs/{k}.pdf", T0, 4, bytearray(b"%PDF")) for k in "zm"], FILES_SCHEMA)
    table = [["Gesellschafter", "Anteil"], ["Torfkontor Holding GmbH", "100 %"]]
    filings = spark.createDataFrame(
        [("data/pdfs/z.pdf", 1, "pdf", "Wiebke Lindqvist 70 %\nTammo Oster 30 %", [], "ok"),
         ("data/pdfs/m.pdf", 2, "pdf", "", [table], "ok")],
        "path string, company_id bigint, kind string, text string, "
        "tables array<array<array<string>>>, decode_status string")
    store = StateStore(spark, str(tmp_path / "state"))
    res = jobs.screening_run(store, lf, o, landed, filings, AS_OF, str(tmp_path / "out"))
    stats = res.stats.first()
    assert (stats["total"], stats["downloaded"], stats["parsed"], stats["qualified"],
            stats["no_gl"]) == (4, 3, 2, 1, 1)
    rows = res.export.rows.collect()
    assert [(r["name"], r["owners"]) for r in rows] == [("Zinnober Druck GmbH", "Wiebke Lindqvist; Tammo Oster")]
    written = open(next(p for p in (tmp_path / "out").rglob("part-*")), "rb").read().decode()
    assert written.startswith("ID;Firma;Ort;Registergericht;")
    assert written.endswith("\r\n") and written.count("\r\n") == 2
    later = AS_OF + dt.timedelta(days=1)
    again = jobs.screening_run(store, lf, o, landed, filings, later, str(tmp_path / "out"))
    assert sorted(map(tuple, again.companies.collect())) == sorted(map(tuple, res.companies.collect()))
    log = store.load("stage_log").groupBy("stage").count().collect()
    assert {r["stage"]: r["count"] for r in log} == {"download": 3, "parse": 2}
    with pytest.raises(ValueError):
        jobs.screening_run(store, lf, o, landed, filings, AS_OF, str(tmp_path / "out"), limit=0)


def test_parse_results_replace_owner_rows(spark):
    sh = spark.createDataFrame([(1, 1, "Old", None, True, "table", T0), (2, 2, "Keep", None, True, "table", T0),
                                (3, 2, "Keep", None, True, "table", T0)], SCHEMAS["shareholders"])
    res = spark.createDataFrame(
        [(1, [("New A", None, True, "table"), ("New B", 5.0, False, "table")])],
        "company_id bigint, shareholders array<struct<name:string,share_percent:double,"
        "is_natural_person:boolean,source:string>>")
    out = up.replace_owner_rows(sh, res, AS_OF).orderBy("id").collect()
    assert [(r["company_id"], r["name"]) for r in out] == [(2, "Keep"), (2, "Keep"), (1, "New A"),
                                                            (1, "New B")]
    assert all(r["id"] > 3 for r in out if r["company_id"] == 1)


def test_search_and_list_tiers(spark):
    c = companies(spark, [company(1, "A")])
    sr = spark.createDataFrame([(1, 0, "Berlin VR 5"), (1, 1, "Hamburg HRB 5"), (1, 2, "Berlin HRB 5"),
                                (1, 3, "Bonn HRA 5")], "company_id bigint, pos bigint, row_text string")
    best = mt.best_search_result(sr, c.withColumn("court", F.lit("Berlin"))).first()
    assert (best["pos"], best["tier"]) == (2, 1)
    de = spark.createDataFrame([(1, 0, "Liste der Gesellschafter", True),
                                (1, 1, "Gesellschafterliste vom 01.02.2019", True),
                                (1, 2, "Gesellschafterliste vom 03.04.2023", True),
                                (2, 0, "Jahresabschluss", True)],
                               "company_id bigint, pos bigint, label string, visible boolean")
    got = mt.best_list_entry(de).collect()
    assert [(r["company_id"], r["pos"], r["tier"]) for r in got] == [(1, 1, 5)]


@pytest.mark.parametrize("court,states", [
    ("Frankfurt (Oder)", ["Brandenburg"]), ("Frankfurt am Main", ["Hessen"]),
    ("Hessen", ["Nordrhein-Westfalen"]), ("Sachsen-Anhalt", ["Sachsen"]),
    ("MUENCHEN", ["Bayern", "Niedersachsen"]), ("", ["Bayern", "Niedersachsen"]),
])
def test_court_states(spark, court, states):
    df = spark.createDataFrame([(court,)], "c string")
    assert df.select(mt.court_states(F.col("c")).alias("s")).first()["s"] == states


@pytest.mark.parametrize("raw,key", [
    ("../../etc/passwd", None), ("path/file", None), ("   ", None), ("!!!", None),
    ("CON", "file_CON"), ("a" * 300, "a" * 200), ("HRB 12345 B", "HRB_12345_B"),
    ("-_ HRB--1 _", "HRB_1"),
])
def test_document_key(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "r string")
    r = df.select(document_key(F.col("r")).alias("k")).first()["k"]
    assert r["key"] == key and (r["error"] is None) == (key is not None)


def test_pdf_magic(spark):
    df = spark.createDataFrame([(bytearray(b"%PDF-1.4"),), (bytearray(b"text"),), (None,),
                                (bytearray(b""),), (bytearray(b"%PD"),)], "c binary")
    assert [r[0] for r in df.select(starts_with_pdf_magic(F.col("c"))).collect()] == \
        [True, False, False, False, False]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for n, data in members:
            z.writestr(n, data)
    return buf.getvalue()


def _write_files(files, root):
    for r in files.collect():
        target = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
        t = r["modification_time"].timestamp()
        os.utime(target, (t, t))


def test_landing_stream_equals_batch_and_restarts(spark, sf001, tmp_path):
    base = {n: read_table(spark, sf001, n) for n in ("companies", "shareholders", "stage_log")}
    landed = read_table(spark, sf001, "landed_files")
    filings = read_table(spark, sf001, "filing_texts")
    batch_store = StateStore(spark, str(tmp_path / "batch"), base)
    batch = jobs.parse_job(batch_store, landed, filings, AS_OF).companies
    stream_store = StateStore(spark, str(tmp_path / "stream"), base)
    landing = str(tmp_path / "landing")
    pdfs = landed.where(F.col("length") > 0)
    first, second = pdfs.where(F.col("path") < "data/pdfs/HRB_5"), pdfs.where(F.col("path") >= "data/pdfs/HRB_5")
    _write_files(first, landing)
    streams.landing_stream(spark, stream_store, landing, filings, str(tmp_path / "ck"), AS_OF)
    _write_files(second, landing)
    out = streams.landing_stream(spark, stream_store, landing, filings, str(tmp_path / "ck"), AS_OF)
    zero_byte = {r["path"] for r in landed.where(F.col("length") == 0).collect()}
    key = lambda r: (r["id"], r["pdf_parsed"], r["natural_persons_count"], r["parsing_confidence"])
    want = sorted(key(r) for r in batch.collect() if r["pdf_path"] not in zero_byte)
    got = sorted(key(r) for r in out.collect() if r["pdf_path"] not in zero_byte)
    assert got == want
    parse_events = stream_store.load("stage_log").where("stage = 'parse'").groupBy("company_id").count()
    assert parse_events.where("count > 1").count() == base["stage_log"].where("stage = 'parse'") \
        .groupBy("company_id").count().where("count > 1").count()
