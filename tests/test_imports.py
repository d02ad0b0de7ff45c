"""Company-list import: CSV reading, aliases, register rules, merge and ids.

Company lists and register texts in these tests are made up for the test, including the
deliberately invalid (Latin-1) bytes.
"""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from ownerlens.functions.registers import city_to_court, register_key_split, register_normalize
from ownerlens.operators import imports as im
from ownerlens.plans import jobs
from ownerlens.sources import lists
from ownerlens.sources.state_store import SCHEMAS, StateStore

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def list_files(spark, files):
    rows = [(p, T0 + dt.timedelta(hours=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


BASE_CSV = "\ufefffirmenname ; STADT;Gericht;HRB;id\nTorfhaus Ziegel KG;Potsdam;;hra 81c;\n" \
           " Wattwerk UG ;Köln; Bonn ;Kiel, VR 5;Q-9\nOhne Nummer eG;Ulm;;n/a;Q-10\n"


def candidates(spark, files):
    lf = list_files(spark, files)
    return im.company_import(im.csv_normalize(im.header_aliases(lists.csv_records(lf))),
                             im.workbook_normalize(lists.workbook_records(lf)), lf)


def test_parse_csv_bytes_quoting_and_sniffing():
    # made-up list with a quoted field spanning lines and a doubled quote
    data = 'Name,Ort\r\n"A ""B"" GmbH","Ber\nlin"\r\n\r\nC AG\r\n'.encode()
    rows = list(lists.parse_csv_bytes(data))
    assert rows == [(0, {"name": 'A "B" GmbH', "ort": "Ber\nlin"}, True),
                    (1, {"name": "C AG", "ort": None}, True)]


def test_parse_csv_latin1_is_flagged():
    data = "Firma;Ort\nM\xfcller GmbH;K\xf6ln\nOk GmbH;Bonn\n".encode("latin-1")
    rows = list(lists.parse_csv_bytes(data))
    assert rows[0][2] is False and rows[0][1]["firma"] == "M\ufffdller GmbH"
    assert rows[1][2] is True


def test_aliases_courts_and_missing_values(spark):
    got = candidates(spark, [("a.csv", BASE_CSV.encode())]).orderBy("arrival").collect()
    assert [(r["name"], r["court"], r["register_num"], r["source_id"]) for r in got] == [
        ("Torfhaus Ziegel KG", "Potsdam", "HRA 81 C", "Torfhaus Ziegel KG"),
        ("Wattwerk UG", "Bonn", "VR 5", "Q-9"), ("Ohne Nummer eG", "", "", "Q-10")]


def test_records_reach_candidates_without_an_exchange(spark):
    lf = list_files(spark, [("a.csv", BASE_CSV.encode())])
    for df in (im.csv_normalize(im.header_aliases(lists.csv_records(lf))),
               im.workbook_normalize(lists.workbook_records(lf))):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("content,n", [
    ("Firma;Ort;Registernummer;ID\n", 0), ("Spalte1;Spalte2;Spalte3\na;b;c\n", 0), ("", 0),
    ("Firma,Ort,Registernummer\nAlpha GmbH,Berlin,HRB 1\n", 1),
    ("Firma;Ort\n   ;Berlin\n;Bonn\nX GmbH;Bonn\n", 1),
])
def test_import_edge_files(spark, content, n):
    assert candidates(spark, [("a.csv", content.encode())]).count() == n


def _xlsx(rows):
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>' if v is not None else ""
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
        + "</row>" for i, r in enumerate(rows))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_rows(spark):
    wb = _xlsx([["Company Name", "Location", "District Court", "Register Number", "ID", "Legal Form"],
                ["Riba Holz GmbH", "Berlin", None, "HRB1504", "LV1", "GmbH"],
                ["Kräwenke SE", "München", "nan", "hrb 6320 b", None, "SE"],
                ["nan", "Bonn", None, "HRB 1", "LV3", None]])
    got = candidates(spark, [("x.XLSX", wb), ("old.xls", b"\xd0\xcf\x11\xe0"), ("e.xlsx", b"")]) \
        .orderBy("arrival").collect()
    assert [(r["name"], r["court"], r["register_num"], r["source_id"]) for r in got] == [
        ("Riba Holz GmbH", "", "HRB 1504", "LV1"), ("Kräwenke SE", "", "HRB 6320 B", "Kräwenke SE")]


def test_workbook_memory_does_not_follow_its_rows():
    def peak(n: int) -> int:
        content = _xlsx([["Company Name", "Location"], *([f"Firma {i}", "Bonn"] for i in range(n))])
        tracemalloc.start()
        try:
            assert sum(1 for _ in lists.read_workbook_rows(content)) == n + 1
            return tracemalloc.get_traced_memory()[1] - len(content)
        finally:
            tracemalloc.stop()
    assert peak(40_000) < peak(2_000) + 500_000


@pytest.mark.parametrize("raw,city,expected", [
    ("HRB 12345", "Berlin", ("HRB", "12345", "Berlin (Charlottenburg)")),
    ("HRB12345", "Berlin", ("HRB", "12345", "Berlin (Charlottenburg)")),
    ("hrb 12345", "Berlin", ("HRB", "12345", "Berlin (Charlottenburg)")),
    ("HRB 175642 B", "Berlin", ("HRB", "175642 B", "Berlin (Charlottenburg)")),
    ("HRA 7834", "Dortmund", ("HRA", "7834", "Dortmund")),
    ("12345", "Hamburg", ("HRB", "12345", "Hamburg")),
    ("Amtsgericht Muenchen HRB 12345", "", ("HRB", "12345", "MUENCHEN")),
    ("", "Berlin", ("", "", "")),
    ("Köln, HRB 7", "", ("HRB", "7", "KÖLN")),
    ("Frankfurt am Main HRB 1", "", ("HRB", "1", "MAIN")),
    ("HRB 1 München", "Bonn", ("HRB", "1 M", "Bonn")),
    ("n/a", "Bonn", ("", "", "")),
])
def test_register_normalize(spark, raw, city, expected):
    df = spark.createDataFrame([(raw, city)], "r string, c string")
    r = df.select(register_normalize(F.col("r"), F.col("c")).alias("x")).first()["x"]
    assert (r["register_type"], r["number"], r["court"]) == expected


@pytest.mark.parametrize("num,expected", [
    ("HRB 12345 B", ("HRB", "12345", "B")), ("PR 1234", ("PR", "1234", None)),
    ("12345", (None, None, None)), ("INVALID", (None, None, None)), ("", (None, None, None)),
])
def test_register_key_split(spark, num, expected):
    df = spark.createDataFrame([(num,)], "n string")
    r = df.select(register_key_split(F.col("n")).alias("x")).first()["x"]
    assert (r["reg_type"], r["digits"], r["suffix"]) == expected


@pytest.mark.parametrize("city,court", [
    ("Munich", "München"), ("Cologne", "Köln"), ("Kleinkleckersdorf", "Kleinkleckersdorf"),
    ("", ""), ("Giessen", "Essen"),
])
def test_city_to_court(spark, city, court):
    df = spark.createDataFrame([(city,)], "c string")
    assert df.select(city_to_court(F.col("c")).alias("x")).first()["x"] == court


def test_import_twice_adds_nothing(spark, tmp_path):
    lf = list_files(spark, [("a.csv", BASE_CSV.encode()),
                            ("b.csv", (BASE_CSV + "Spät AG;Bonn;;;\n").encode())])
    store = StateStore(spark, str(tmp_path / "state"))
    first = jobs.company_import_job(store, lf, T0).companies
    rows1 = sorted((r["id"], r["name"], r["register_num"]) for r in first.collect())
    assert rows1 == [(1, "Torfhaus Ziegel KG", "HRA 81 C"), (2, "Wattwerk UG", "VR 5"),
                     (3, "Ohne Nummer eG", ""), (4, "Spät AG", "")]
    second = jobs.company_import_job(store, lf, T0, label="again").companies
    assert sorted((r["id"], r["name"], r["register_num"]) for r in second.collect()) == rows1


def test_import_deals_lists_over_tasks(spark):
    lf = list_files(spark, [(f"{i}.csv", BASE_CSV.encode()) for i in range(40)]).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        got = jobs.import_lists(lf, spark.createDataFrame([], SCHEMAS["companies"]), T0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert got.csv_records.select(F.spark_partition_id()).distinct().count() > 1
    assert got.companies.count() == 3 and got.csv_records.count() == 120


def test_insert_new_resolves_stored_ids(spark):
    stored = spark.createDataFrame(
        [(7, "X", "Wattwerk UG", "", "", "VR", "VR 5", False, False, None, None, None, None,
          None, T0, T0)], SCHEMAS["companies"])
    lf = list_files(spark, [("a.csv", (BASE_CSV + "Torfhaus Ziegel KG;Bonn;;HRA 81 C;Z\n").encode())])
    cands = im.candidates_in_order(im.csv_normalize(im.header_aliases(lists.csv_records(lf))),
                                   im.workbook_normalize(lists.workbook_records(lf)), lf)
    got = {(r["name"], r["row_pos"]): (r["company_id"], r["inserted"])
           for r in im.company_insert_new(cands, stored).collect()}
    assert got == {("Torfhaus Ziegel KG", 0): (8, True), ("Wattwerk UG", 1): (7, False),
                   ("Ohne Nummer eG", 2): (9, True), ("Torfhaus Ziegel KG", 3): (8, False)}
