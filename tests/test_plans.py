"""Plans stay in the JVM: only the file readers and decoders evaluate Python."""

from __future__ import annotations

import os
import re

from ownerlens import catalog

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|EvalPython|PythonUDF|FlatMapGroupsInPandas")
# Queries whose input is file bytes that only Python libraries read.
READS_FILES = {"csv_ingest", "workbook_ingest", "header_aliases", "csv_normalize",
               "workbook_normalize", "company_import", "company_insert_new", "assign_ids",
               "register_normalize", "archive_unpack", "pdf_decode", "scan_ocr"}
JVM_ONLY = ["name_clean", "share_normalize", "name_noise_filter", "owner_classify",
            "table_column_detect", "table_owners", "text_owners", "scan_owners", "layout_union",
            "table_else_text", "owner_dedup", "owner_counts", "parse_confidence",
            "qualify_companies", "document_parse", "document_scan", "pdf_magic_check",
            "file_pseudonym", "new_files", "newest_landed_file", "retention_expired",
            "retention_summary", "pending_downloads", "pending_parsing", "bounded_batch",
            "download_schedule", "low_confidence_review", "funnel_stats", "funnel_rates_eta",
            "owner_name_list", "qualified_leads", "leads_sorted", "apply_fetch_outcomes",
            "missing_documents", "stage_outcome_counts", "shared_document_paths",
            "register_key_split", "city_to_court", "court_to_state", "court_directory_match",
            "best_search_result", "best_list_entry", "search_request_build",
            "fetch_target_choice", "document_key"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jvm_only_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in JVM_ONLY:
        assert name not in READS_FILES
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert not PYTHON_NODES.search(plan), name


def test_file_readers_use_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("csv_ingest", "workbook_ingest", "archive_unpack", "pdf_decode", "scan_ocr"):
        assert PYTHON_NODES.search(_plan(getattr(catalog, name)(spark, folder))), name


def test_best_row_choices_pre_aggregate(spark, data_dir):
    """Choices per company are combined map-side, so a company holding a large share of the
    rows is never gathered into one task, and no window sorts a whole company."""
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("best_list_entry", "best_search_result", "newest_landed_file",
                 "apply_fetch_outcomes", "owner_name_list"):
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert re.search(r"partial_(min|max|listagg)", plan), name
        assert "Window" not in plan, name
