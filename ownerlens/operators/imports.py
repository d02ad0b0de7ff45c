"""From company-list rows to stored companies: aliases, normalisation, merge and ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.functions import vocab
from ownerlens.functions.registers import canonical_register_num, register_normalize
from ownerlens.functions.text import ustrip
from ownerlens.operators.sequence import max_id, with_sequence
from ownerlens.operators.updates import COMPANY_COLUMNS, ts

CANDIDATE_COLUMNS = ("path", "row_pos", "source_id", "name", "city", "court", "register_type",
                     "register_num")


def _field(name: str) -> Column:
    return F.try_element_at("fields", F.lit(name))


def header_aliases(records: DataFrame) -> DataFrame:
    """Per valid CSV record: the first non-empty alias value of each field, stripped.

    Emptiness is tested before stripping, so a white-space value ends the search with ''.
    """
    return records.where(F.col("valid_utf8") == F.lit(True)).select("path", "row_pos", *[
        ustrip(F.coalesce(*[F.nullif(_field(a), F.lit("")) for a in aliases])).alias(field)
        for field, aliases in vocab.CSV_FIELD_ALIASES.items()])


def _candidates(df: DataFrame, court_from_register: bool) -> DataFrame:
    city = F.coalesce(F.col("city"), F.lit(""))
    reg = register_normalize(F.coalesce(F.col("register_raw"), F.lit("")), city)
    staged = df.select("path", "row_pos", "name", city.alias("city"), "court", "source_id",
                       reg.alias("_reg"))
    court = F.coalesce(F.col("court"), F.lit(""))
    if court_from_register:
        court = F.when(court != "", court).otherwise(F.col("_reg.court"))
    source_id = F.when(F.col("source_id").isNull() | (F.col("source_id") == ""),
                       F.col("name")).otherwise(F.col("source_id"))
    return staged.select(
        "path", F.col("row_pos").cast("long").alias("row_pos"), source_id.alias("source_id"),
        "name", "city", court.alias("court"),
        F.col("_reg.register_type").alias("register_type"),
        canonical_register_num(F.col("_reg.register_type"), F.col("_reg.number"))
        .alias("register_num"))


def csv_normalize(resolved: DataFrame) -> DataFrame:
    """Company candidates of resolved CSV records; nameless records are dropped and the
    court is derived from the register text or the city when not given."""
    named = resolved.where(F.col("name").isNotNull() & (F.col("name") != ""))
    return _candidates(named, court_from_register=True)


def workbook_fields(records: DataFrame) -> DataFrame:
    """The fields of every workbook record by exact header; values stripped and the text
    ``nan`` (or a missing cell) as ''."""
    def clean(header: str) -> Column:
        s = ustrip(F.coalesce(_field(header), F.lit("")))
        return F.when(s == "nan", F.lit("")).otherwise(s)

    return records.select("path", "row_pos", *[clean(h).alias(f) for f, h in vocab.WORKBOOK_HEADERS.items()])


def workbook_normalize(records: DataFrame) -> DataFrame:
    """Company candidates of workbook records; the court is only the given one."""
    f = workbook_fields(records).where(F.col("name") != "")
    return _candidates(f, court_from_register=False)


ORDER = ("file_time", "path", "row_pos")


def candidates_in_order(csv_candidates: DataFrame, workbook_candidates: DataFrame,
                        list_files: DataFrame) -> DataFrame:
    """All candidates with ``file_time``: (file_time, path, row_pos) is the arrival order."""
    allc = csv_candidates.select(*CANDIDATE_COLUMNS).unionByName(
        workbook_candidates.select(*CANDIDATE_COLUMNS))
    # One small row per list file; adaptive execution broadcasts them by their measured size
    # and otherwise splits the partition of a file that holds a large share of all records.
    times = list_files.select("path", F.col("modification_time").alias("file_time"))
    return allc.join(times, "path", "left")


def list_candidates(csv_records: DataFrame, workbook_records: DataFrame, list_files: DataFrame) -> DataFrame:
    """Every candidate of all lists, see :func:`candidates_in_order`."""
    return candidates_in_order(csv_normalize(header_aliases(csv_records)), workbook_normalize(workbook_records),
                               list_files)


def company_import(csv_candidates: DataFrame, workbook_candidates: DataFrame,
                   list_files: DataFrame) -> DataFrame:
    """All candidates with ``arrival``: rank from 1 by file time, path, row position."""
    c = candidates_in_order(csv_candidates, workbook_candidates, list_files)
    return with_sequence(c, list(ORDER), "arrival").drop("file_time")


def stored_keys(companies: DataFrame) -> DataFrame:
    """Stored ``(name, register_num)`` keys and their id, compared exactly: a stored NULL
    number equals no candidate (candidates always carry a number or '')."""
    return (companies.where(F.col("name").isNotNull() & F.col("register_num").isNotNull())
            .groupBy("name", "register_num").agg(F.min("id").alias("stored_id")))


def first_records(candidates: DataFrame) -> DataFrame:
    """The first record, in arrival order, of every candidate key; the minimum is taken
    map-side first, so a key repeated across a third of all records costs no hot task."""
    first = F.min(F.struct(*[F.col(c) for c in ORDER + ("source_id", "city", "court",
                                                        "register_type")]))
    return (candidates.groupBy("name", "register_num").agg(first.alias("f"))
            .select("name", "register_num", "f.*"))


def assign_ids(candidates: DataFrame, companies: DataFrame) -> DataFrame:
    """Ids M+1, M+2, ... for the new keys in the arrival order of their first record.

    ``candidates`` carry ``file_time`` (see :func:`candidates_in_order`). Only the new
    keys are numbered, not every record.
    """
    new = first_records(candidates).join(stored_keys(companies), ["name", "register_num"],
                                         "left_anti")
    ranked = with_sequence(new, list(ORDER), "id", max_id(companies) + 1)
    return ranked.select("name", "register_num", "id", *ORDER, "source_id", "city", "court",
                         "register_type")


def company_insert_new(candidates: DataFrame, companies: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per candidate record: the company id it resolves to and whether it is inserted.
    ``ids`` is the result of :func:`assign_ids`, if there already is one."""
    ids = assign_ids(candidates, companies) if ids is None else ids
    stored = stored_keys(companies)
    first = ids.select("name", "register_num", F.col("id").alias("_new_id"),
                       F.col("path").alias("_fp"), F.col("row_pos").alias("_fr"))
    j = (candidates.join(stored, ["name", "register_num"], "left")
         .join(first, ["name", "register_num"], "left"))
    is_first = (F.col("path") == F.col("_fp")) & (F.col("row_pos") == F.col("_fr"))
    return j.select("path", "row_pos", "name", "register_num",
                    F.coalesce("stored_id", "_new_id").alias("company_id"),
                    (F.col("stored_id").isNull() & F.coalesce(is_first, F.lit(False)))
                    .alias("inserted"))


def new_company_rows(ids: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows to insert: one per new key, from its first record."""
    now = ts(as_of)
    return ids.select(
        F.col("id").cast("long"), "source_id", "name", "city", "court", "register_type",
        "register_num", F.lit(False).alias("dk_downloaded"), F.lit(False).alias("pdf_parsed"),
        F.lit(None).cast("string").alias("pdf_path"),
        F.lit(None).cast("long").alias("natural_persons_count"),
        F.lit(None).cast("long").alias("legal_entities_count"),
        F.lit(None).cast("double").alias("parsing_confidence"),
        F.lit(None).cast("boolean").alias("is_qualified"),
        now.alias("created_at"), now.alias("updated_at"))


def merge_companies(companies: DataFrame, ids: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The companies table after inserting the unseen keys that :func:`assign_ids` found; stored
    rows never change."""
    return companies.select(*COMPANY_COLUMNS).unionByName(new_company_rows(ids, as_of).select(*COMPANY_COLUMNS))


def import_audit(list_files: DataFrame, csv_records: DataFrame, workbook_records: DataFrame,
                 readable_workbooks: DataFrame, merged: DataFrame) -> DataFrame:
    """Per list file: readable, imported, skipped and quarantined record counts, and the
    number of stored companies without a register number after the import."""
    def counted(fields: DataFrame) -> DataFrame:
        return fields.select("path", F.when(F.coalesce("name", F.lit("")) == "", "skipped").otherwise("imported")
                             .alias("fate"))

    fates = counted(header_aliases(csv_records)).unionByName(counted(workbook_fields(workbook_records))).unionByName(
        csv_records.where(~F.col("valid_utf8")).select("path", F.lit("quarantined").alias("fate")))
    counts = fates.groupBy("path").agg(*[
        F.count_if(F.col("fate") == f).cast("long").alias(f"rows_{f}") for f in ("imported", "skipped", "quarantined")])
    without_reg = merged.where(F.col("register_num").isNull()
                               | (F.col("register_num") == "")).count()
    j = (list_files.select("path", "length").join(counts, "path", "left")
         .join(readable_workbooks.select("path", F.col("readable").alias("_wb_ok")), "path", "left"))
    zero = F.lit(0).cast("long")
    return j.select(
        "path", F.coalesce("_wb_ok", F.col("length") > 0).alias("readable"),
        *[F.coalesce(c, zero).alias(c) for c in ("rows_imported", "rows_skipped", "rows_quarantined")],
        F.lit(without_reg).cast("long").alias("companies_without_register"))
