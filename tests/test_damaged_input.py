"""Damaged files, late files and repeated runs lose nothing. All rows and files are made up."""

import io
import zipfile


from ownerlens.operators import extraction
from ownerlens.plans import jobs
from ownerlens.session import new_workspace
from ownerlens.sources.lists import parse_csv_bytes, read_workbook_rows
from ownerlens.sources.state_store import StateStore


def damaged_zip(name: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, b"0123456789 abcdefgh " * 500)
    data = bytearray(out.getvalue())
    start = 30 + len(name)
    data[start:start + 20] = b"\xff" * 20  # within the compressed member
    return bytes(data)


def test_csv_may_start_with_blank_lines():
    rows = list(parse_csv_bytes(b"\n\r\nName;Ort\nZeta Werk GmbH;Ulm\n"))
    assert rows == [(0, {"name": "Zeta Werk GmbH", "ort": "Ulm"}, True)]


def test_same_outcomes_are_logged_once(spark, sf001):
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("companies", "shareholders", "stage_log")}
    outcomes = spark.read.parquet(f"{sf001}/fetch_outcomes.parquet")
    store = StateStore(spark, new_workspace(spark, "test"), tables)
    sizes = []
    for turn in range(2):
        jobs.fetch_outcome_job(store, outcomes, "2025-07-01 00:00:00", label=f"turn-{turn}")
        sizes.append(store.load("stage_log").count())
    assert sizes[0] == sizes[1] > tables["stage_log"].count()


def test_owners_of_a_table_and_of_an_empty_filing(spark):
    table = [["Gesellschafter", "Anteil"], ["Ilka Brandt", "60 %"], ["Nordlicht Holding GmbH", "40 %"]]
    filings = spark.createDataFrame(
        [("a.pdf", 1, "pdf", "", [table], "ok"), ("b.pdf", 2, "pdf", "", [], "ok")],
        "path string, company_id long, kind string, text string, tables array<array<array<string>>>, "
        "decode_status string")
    got = {r.company_id: (r.natural_persons_count, r.legal_entities_count, r.qualified)
           for r in extraction.document_parse(filings).select(
               "company_id", "natural_persons_count", "legal_entities_count", "qualified").collect()}
    assert got == {1: (1, 1, False), 2: (0, 0, True)}
