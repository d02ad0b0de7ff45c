"""Streams equal their batch jobs, and a restart neither repeats nor misses input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ownerlens.plans import jobs
from ownerlens.session import read_table
from ownerlens.sources.state_store import StateStore
from ownerlens.streaming import jobs as streams

AS_OF = "2025-07-01 00:00:00"


def _write_files(rows, root):
    for r in rows:
        target = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
        t = r["modification_time"].timestamp()
        os.utime(target, (t, t))


def _base(spark, folder):
    return {n: read_table(spark, folder, n) for n in ("companies", "shareholders", "stage_log")}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_import_stream_equals_batch(spark, sf001, tmp_path):
    lf = read_table(spark, sf001, "list_files")
    batch = jobs.company_import_job(StateStore(spark, str(tmp_path / "b"), _base(spark, sf001)),
                                    lf, AS_OF).companies
    store = StateStore(spark, str(tmp_path / "s"), _base(spark, sf001))
    files = sorted(lf.where(F.col("length") > 0).collect(),
                   key=lambda r: (r["modification_time"], r["path"]))
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    half = len(files) // 2
    _write_files(files[:half], landing)
    streams.company_import_stream(spark, store, landing, ck, AS_OF)
    _write_files(files[half:], landing)
    out = streams.company_import_stream(spark, store, landing, ck, AS_OF)
    again = streams.company_import_stream(spark, store, landing, ck, AS_OF)
    assert _rows(out) == _rows(batch)
    assert _rows(again) == _rows(batch)


def test_fetch_stream_equals_batch(spark, sf001, tmp_path):
    outcomes = read_table(spark, sf001, "fetch_outcomes")
    batch = jobs.fetch_outcome_job(StateStore(spark, str(tmp_path / "b"), _base(spark, sf001)),
                                   outcomes, AS_OF)
    store = StateStore(spark, str(tmp_path / "s"), _base(spark, sf001))
    feed, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    # Deliver the feed in three files; the last holds the oldest rows (late deliveries).
    ordered = outcomes.orderBy("attempted_at").collect()
    parts = [ordered[len(ordered) // 3:2 * len(ordered) // 3], ordered[2 * len(ordered) // 3:],
             ordered[:len(ordered) // 3] + ordered[-5:]]
    schema = outcomes.schema
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{feed}/p{i}")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    streams.fetch_outcome_stream(spark, store, feed + "/*", ddl, ck, AS_OF, 1)
    spark.createDataFrame(parts[2], schema).coalesce(1).write.parquet(f"{feed}/p2")
    out = streams.fetch_outcome_stream(spark, store, feed + "/*", ddl, ck, AS_OF, 1)
    assert _rows(out) == _rows(batch)
    new_events = store.load("stage_log").count() - _base(spark, sf001)["stage_log"].count()
    applied = outcomes.join(read_table(spark, sf001, "companies").select(F.col("id").alias("company_id")),
                            "company_id", "left_semi").select("company_id").distinct().count()
    assert new_events == applied


def test_landing_listing_stream_equals_batch(spark, sf001, tmp_path):
    landed = read_table(spark, sf001, "landed_files").select("path", "modification_time", "length")
    filings = read_table(spark, sf001, "filing_texts")
    batch = jobs.parse_job(StateStore(spark, str(tmp_path / "b"), _base(spark, sf001)),
                           read_table(spark, sf001, "landed_files"), filings, AS_OF).companies
    store = StateStore(spark, str(tmp_path / "s"), _base(spark, sf001))
    feed, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    landed.where(F.col("path") < "data/pdfs/HRB_5").write.parquet(f"{feed}/p0")
    streams.landing_stream(spark, store, feed + "/*", filings, ck, AS_OF, 1, listing=True)
    landed.where(F.col("path") >= "data/pdfs/HRB_5").write.parquet(f"{feed}/p1")
    out = streams.landing_stream(spark, store, feed + "/*", filings, ck, AS_OF, 1, listing=True)
    assert _rows(out) == _rows(batch)
    parse_events = store.load("stage_log").where(F.col("created_at") == F.lit(AS_OF).cast("timestamp"))
    assert parse_events.groupBy("company_id").count().where("count > 1").count() == 0


def test_import_stream_misses_no_file_name(spark, tmp_path):
    # Made-up lists; Spark's file source would hide both names.
    rows = [(name, dt.datetime(2025, 1, day), len(text), bytearray(text.encode())) for day, name, text in
            [(2, "_neu.csv", "Firma;Ort\nPappelhof eG;Jena\n"), (1, ".alt.csv", "Firma;Ort\nUlmenhof eG;Jena\n")]]
    feed = str(tmp_path / "feed")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], f"{streams.LISTING_SCHEMA}, content binary").write.parquet(f"{feed}/p{i}")
    store = StateStore(spark, str(tmp_path / "state"))
    for _ in range(2):
        out = streams.company_import_stream(spark, store, feed + "/*", str(tmp_path / "ck"), AS_OF, listing=True)
        assert {r["id"]: r["name"] for r in out.collect()} == {1: "Ulmenhof eG", 2: "Pappelhof eG"}
