"""The command line over real files: a full run, then statistics and a dry-run cleanup.

Files and outcomes in this test are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from ownerlens.plans import cli

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_run_stats_cleanup(spark, tmp_path):
    lists = tmp_path / "lists"
    lists.mkdir()
    (lists / "a.csv").write_text("Firma;Ort;Registernummer\nAlpha GmbH;Berlin;HRB 1\n"
                                 "Beta GmbH;Bonn;HRB 2\n", encoding="utf-8")
    storage = tmp_path / "storage"
    landed = storage / "data" / "pdfs"
    landed.mkdir(parents=True)
    (landed / "a.pdf").write_bytes(b"%PDF-1.4")
    old = (T0 - dt.timedelta(days=400)).timestamp()
    os.utime(landed / "a.pdf", (old, old))
    spark.createDataFrame([(1, T0, True, "data/pdfs/a.pdf", None, False), (2, T0, False, None, "x", False)],
                          "company_id bigint, attempted_at timestamp, success boolean, "
                          "pdf_path string, error string, no_gl_available boolean") \
        .write.parquet(str(tmp_path / "outcomes.parquet"))
    # a made-up decoded filing with one natural owner
    spark.createDataFrame([("data/pdfs/a.pdf", 1, "pdf", "1. Max Mustermann, geb. 01.01.1980", [], "ok")],
                          "path string, company_id bigint, kind string, text string, "
                          "tables array<array<array<string>>>, decode_status string") \
        .write.parquet(str(tmp_path / "filings.parquet"))
    state = str(tmp_path / "state")
    common = ["--state", state, "--as-of", "2025-07-01 00:00:00"]
    stats = cli.main(common + ["run", "--lists", str(lists), "--outcomes",
                               str(tmp_path / "outcomes.parquet"), "--landed",
                               str(storage), "--filings",
                               str(tmp_path / "filings.parquet"), "--out", str(tmp_path / "out")],
                     spark).first()
    assert (stats["total"], stats["downloaded"], stats["parsed"], stats["qualified"]) == (2, 2, 1, 1)
    again = cli.main(common + ["stats"], spark).first()
    assert again["parsed"] == 1
    summary = {r["category"]: r["expired"] for r in cli.main(
        common + ["cleanup", "--landed", str(storage), "--dry-run"], spark).collect()}
    assert summary == {"pdfs": 1, "exports": 0, "debug": 0, "total": 1}


def test_export_is_named_by_run_time(spark, tmp_path):
    rows = cli.main(["--state", str(tmp_path / "state"), "--as-of", "2025-07-01 08:09:10",
                     "export", "--out", str(tmp_path / "out")], spark)
    assert rows.count() == 0
    assert (tmp_path / "out" / "qualified_leads_20250701_080910").is_dir()
