"""Every catalogue query runs on tables with their schemas and no rows."""

from __future__ import annotations

import inspect
import os

from ownerlens import catalog
from ownerlens.session import read_table

TABLES = ["list_files", "companies", "shareholders", "stage_log", "fetch_outcomes",
          "search_results", "document_entries", "download_listings", "downloaded_files", "landed_files",
          "filing_texts", "court_directory"]


def test_queries_on_empty_tables(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        read_table(spark, src, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    names = [n for n, f in inspect.getmembers(catalog, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == catalog.__name__]
    assert names
    for name in names:
        df = getattr(catalog, name)(spark, str(tmp_path))
        rows = df.collect()
        if name in ("funnel_stats", "funnel_rates_eta", "stats_report_job", "stage_outcome_counts"):
            assert len(rows) == 1, name
        elif name in ("retention_summary", "retention_cleanup_job"):
            assert [r["expired"] for r in rows] == [0, 0, 0, 0], name
        elif name == "leads_csv_sink":
            assert len(rows) == 1, name
        else:
            assert rows == [], name
