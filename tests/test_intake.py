"""Documents that fetches left in the download folder. All companies and files are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from ownerlens.plans import jobs
from ownerlens.sources.state_store import SCHEMAS, StateStore

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
PDF = b"%PDF-1.4 text"


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name.replace("_", "."), content)
    return out.getvalue()


def test_every_kind_of_download(spark, tmp_path):
    registers = {1: "HRB 7", 2: "HRB 7", 3: "../x", 4: "HRB 4", 5: "HRB 5", 6: "HRB 6", 7: "HRB 8", 8: "HRB 9", 9: "HRB 10"}
    companies = [(i, None, f"Firma {i}", None, None, None, r, True, False, None, None, None, None, None, T0, T0)
                 for i, r in registers.items()]
    files = {1: ("a.zip", archive(notes_txt=b"x", list_PDF=PDF, other_pdf=b"y")), 2: ("b.PDF", b"<html>"),
             3: ("c.pdf", PDF), 4: None, 5: ("e.pdf", None), 6: ("f.zip", archive(a_txt=b"x")),
             7: ("g.ZIP", b"PK no archive"), 8: ("h.zip", archive(scan_TIFF=b"II*")), 9: ("i.tif", b"II*"),
             10: ("j.pdf", PDF)}
    listings = [(i, "after", f"down/{f[0]}", T0, 1) for i, f in files.items() if f]
    listings += [(i, "after", "down/old.pdf", T0 - dt.timedelta(1), 1) for i in files if i != 4]
    listings += [(4, phase, "down/old.pdf", T0, 1) for phase in ("before", "after")]
    store = StateStore(spark, str(tmp_path), {"companies": spark.createDataFrame(companies, SCHEMAS["companies"])})
    listings = spark.createDataFrame(listings, "company_id long, phase string, path string, "
                                               "modification_time timestamp, length long")
    contents = spark.createDataFrame([(f"down/{f[0]}", bytearray(f[1])) for f in files.values() if f and f[1]],
                                     "path string, content binary")

    def run(label, contents):
        return {r[0]: (*r[2:5], r.content and bytes(r.content)) for r in jobs.document_intake_job(
            store, listings, contents, T0, label).collect()}

    failed = {3: (None, "rejected", None, None), 4: (None, "no_file", None, None), 5: (None, "missing", None, None),
              6: (None, "no_document", None, None), 7: (None, "corrupt", None, None),
              10: (None, "rejected", None, None)}  # no such company
    assert run("first", contents) == failed | {
        1: ("HRB_7_gesellschafterliste.pdf", "ok", True, PDF), 2: ("HRB_7_gesellschafterliste.pdf", "ok", False, b"<html>"),
        8: ("HRB_9_gesellschafterliste.tif", "ok", None, b"II*"), 9: ("i.tif", "ok", None, b"II*")}
    late = spark.createDataFrame([("down/e.pdf", bytearray(PDF))], contents.schema)
    assert run("second", contents.union(late)) == failed | {5: ("HRB_5_gesellschafterliste.pdf", "ok", True, PDF)}
    assert store.load("documents").where("stored_name = 'HRB_7_gesellschafterliste.pdf'").count() == 2
