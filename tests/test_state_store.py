"""Snapshots of the stored tables and the leads file.

Companies and owners in these tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from ownerlens.plans import jobs
from ownerlens.sources.state_store import SCHEMAS, StateStore, load_companies

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def company(i, name, city=None, qualified=True, conf=0.5):
    return (i, None, name, city, None, "HRB", "HRB 1", True, True, "p.pdf", 1, 0, conf, qualified,
            T0, T0)


def test_absent_tables_read_empty_with_schema(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "s"))
    for name, schema in SCHEMAS.items():
        df = store.load(name)
        assert df.schema == schema and df.count() == 0


def test_versions_and_text_defaults(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "s"))
    c1 = spark.createDataFrame([company(1, "A")], SCHEMAS["companies"])
    store.commit({"companies": c1}, "one")
    c2 = spark.createDataFrame([company(1, "A"), company(2, "B")], SCHEMAS["companies"])
    store.commit({"companies": c2}, "two")
    assert store.load("companies").count() == 2
    loaded = load_companies(store.load("companies")).orderBy("id").first()
    assert (loaded["source_id"], loaded["city"], loaded["court"]) == ("", "", "")
    assert loaded["pdf_path"] == "p.pdf" and loaded["is_qualified"] is True
    again = StateStore(spark, str(tmp_path / "s"))
    assert again.committed_labels() == {"one", "two"} and again.load("companies").count() == 2


def test_log_is_append_only(spark, tmp_path):
    base = spark.createDataFrame([(1, 1, "download", "success", "", T0)], SCHEMAS["stage_log"])
    store = StateStore(spark, str(tmp_path / "s"), {"stage_log": base})
    store.commit({"stage_log": spark.createDataFrame([(2, 1, "parse", "success", "", T0)],
                                                     SCHEMAS["stage_log"])}, "a")
    store.commit({"stage_log": spark.createDataFrame([(3, 2, "download", "error", "x", T0)],
                                                     SCHEMAS["stage_log"])}, "b")
    assert sorted(r["id"] for r in store.load("stage_log").collect()) == [1, 2, 3]


def test_leads_file_quoting(spark, tmp_path):
    # made-up company names that need quoting in a semicolon-separated file
    rows = [company(1, 'Alpha; "Beta" GmbH', city="Ber\r\nlin", conf=1.0), company(2, "Zed", conf=0.65),
            company(3, "Gone", qualified=False)]
    store = StateStore(spark, str(tmp_path / "s"), {
        "companies": spark.createDataFrame(rows, SCHEMAS["companies"]),
        "shareholders": spark.createDataFrame([(1, 2, "Max Muster", 50.0, True, "table", T0)],
                                              SCHEMAS["shareholders"])})
    out = jobs.leads_export_job(store, str(tmp_path / "out"))
    assert out.count == 2
    part = next(p for p in (tmp_path / "out").rglob("part-*"))
    assert out.file.endswith(part.name)
    text = part.read_bytes().decode("utf-8")
    assert text == ("ID;Firma;Ort;Registergericht;Registerart;Registernummer;"
                    "Anzahl Gesellschafter;Konfidenz;Gesellschafter\r\n"
                    '1;"Alpha; ""Beta"" GmbH";"Ber\r\nlin";;HRB;HRB 1;1;1.0;\r\n'
                    "2;Zed;;;HRB;HRB 1;1;0.65;Max Muster\r\n")


def test_empty_leads_file_has_header(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "s"))
    out = jobs.leads_export_job(store, str(tmp_path / "out"))
    part = next(p for p in (tmp_path / "out").rglob("part-*"))
    assert out.count == 0 and part.read_text().startswith("ID;Firma;")
