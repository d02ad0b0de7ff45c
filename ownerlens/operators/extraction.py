"""Owner extraction from decoded filings.

A filing (one row of the decoded-documents table: ``path, company_id, kind, text,
tables, decode_status``) is parsed entirely inside its own row: table owners, the seven
text layouts, the table-else-text choice, de-duplication, classification, counts and the
confidence score are array expressions over that row. Parsing therefore needs no shuffle
at all; it is a single narrow stage over the scan, and a huge document costs one task
no more than its own size.

Candidate owners are ``struct(block, pos, name, share_percent, source)``: ``block`` is the
table index or the layout index, ``pos`` the row index or match index, which together
give the document order used by "first wins" rules.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerlens.functions import vocab
from ownerlens.functions.text import (
    contains_any,
    is_natural_person,
    name_clean,
    name_keep,
    share_normalize,
    ustrip,
)

OWNER_FIELDS = ("block", "pos", "name", "share_percent", "source")
_CANDIDATE_FIELDS = [
    T.StructField("block", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("share_percent", T.DoubleType()),
    T.StructField("source", T.StringType()),
]
CANDIDATE_TYPE = T.StructType(_CANDIDATE_FIELDS)
OWNER_TYPE = T.StructType(_CANDIDATE_FIELDS + [T.StructField("is_natural_person", T.BooleanType())])

# Text-layout building blocks (Java regex, Unicode mode).
_S = r"[\s\x{1c}-\x{1f}]"          # one white-space character, line breaks included
_N = r"[A-ZÄÖÜ][a-zäöüß]+"          # a capitalised name word
_D = r"\d{2}\.\d{2}\.\d{4}"         # a date, not validated
_R = rf"(?:{_S}+{_N}){{1,30}}"      # 1 to 30 further name words (bounded: no deep recursion)

# (block, layout, pattern, name groups in output order, source prefix)
TEXT_LAYOUTS: tuple[tuple[int, str, str, tuple[int, ...], str], ...] = (
    (0, "standard_birth",
     rf"(?U)({_N}),{_S}*({_N}(?:{_S}+{_N})?),{_S}*([^,*]+),{_S}*\*{_S}*({_D})", (2, 1), "regex"),
    (1, "name_first", rf"(?U)({_N}{_R}),{_S}*([^,*]+),{_S}*\*{_S}*({_D})", (1,), "regex"),
    (2, "numbered_geb", rf"(?U)\d+\.{_S}*({_N}{_R}),?{_S}*geb\.{_S}*({_D})", (1,), "regex"),
    (3, "name_share", rf"(?U)({_N}{_R}){_S}+(\d+(?:[.,]\d+)?){_S}*(%|EUR|€)", (1,), "regex"),
    (4, "name_only", rf"(?Umd)^({_N}(?:{_S}+{_N}){{1,3}})$", (1,), "regex"),
    (5, "ocr_name_date_place", rf"(?U)({_N}){_S}+({_N}){_S}+({_D}){_S}+({_N})", (2, 1), "ocr"),
    (6, "ocr_name_date", rf"(?U)({_N}){_S}+({_N}){_S}+({_D})", (2, 1), "ocr"),
)
TEXT_BLOCKS = (0, 1, 2, 3, 4)
SCAN_BLOCKS = (5, 6)

_STAR_DATE = rf"(?U)\*{_S}*{_D}"


def _candidate(block: Column | int, pos: Column, name: Column, share: Column | None,
               source: Column | str) -> Column:
    return F.struct(
        (F.lit(block) if isinstance(block, int) else block).cast("long").alias("block"),
        pos.cast("long").alias("pos"),
        name.alias("name"),
        (share if share is not None else F.lit(None)).cast("double").alias("share_percent"),
        (F.lit(source) if isinstance(source, str) else source).alias("source"),
    )


# ---------------------------------------------------------------- tables
def _first_true(flags: Column) -> Column:
    """0-based index of the first true element, NULL when none."""
    return F.nullif(F.array_position(flags, True), F.lit(0)) - 1


def table_headers(table: Column) -> Column:
    """Row 0 lower-cased, NULL cells as ''."""
    return F.transform(F.coalesce(F.get(table, 0), F.array().cast("array<string>")),
                       lambda h: F.coalesce(F.lower(h), F.lit("")))


def name_column(table: Column,
                name_terms: Sequence[str] = vocab.NAME_COLUMN_TERMS,
                number_terms: Sequence[str] = vocab.NUMBER_COLUMN_TERMS) -> Column:
    """Leftmost header holding a name term; else the leftmost non-empty header free of
    running-number terms; else NULL."""
    headers = table_headers(table)
    by_term = _first_true(F.transform(headers, lambda h: contains_any(h, name_terms)))
    fallback = _first_true(F.transform(
        headers, lambda h: (h != "") & ~contains_any(h, number_terms)))
    return F.coalesce(by_term, fallback)


def share_column(table: Column, share_terms: Sequence[str] = vocab.SHARE_COLUMN_TERMS) -> Column:
    """Leftmost header holding a share term, NULL when none."""
    return _first_true(F.transform(table_headers(table),
                                   lambda h: contains_any(h, share_terms)))


def _table_layouts(tables: Column) -> Column:
    """Per table: its rows, index and detected name and share columns (computed once)."""
    tbl = F.coalesce(tables, F.array().cast("array<array<array<string>>>"))
    return F.transform(tbl, lambda t, b: F.struct(
        t.alias("rows"), b.alias("block"), name_column(t).cast("int").alias("name_col"),
        share_column(t).cast("int").alias("share_col")))


def _table_owner_array(meta: Column) -> Column:
    table, block = meta["rows"], meta["block"]
    name_col, share_col = meta["name_col"], meta["share_col"]

    def row_candidate(row: Column, i: Column) -> Column:
        cell = F.get(row, name_col)
        t = ustrip(F.coalesce(cell, F.lit("")))
        share_cell = F.get(row, share_col)
        share = F.when(share_col.isNotNull() & (F.coalesce(share_cell, F.lit("")) != ""),
                       share_normalize(share_cell))
        usable = (i >= 1) & (F.size(row) > name_col) & name_keep(t)
        return F.struct(usable.alias("usable"),
                        _candidate(block, i, name_clean(t), share, "table").alias("c"))

    rows = F.filter(F.transform(table, row_candidate),
                    lambda r: F.coalesce(r["usable"], F.lit(False)))
    usable_table = (F.size(table) >= 2) & name_col.isNotNull()
    return F.when(F.coalesce(usable_table, F.lit(False)),
                  F.transform(rows, lambda r: r["c"])).otherwise(
        F.array().cast(T.ArrayType(CANDIDATE_TYPE)))


def table_owner_candidates_from_layouts(layouts: Column) -> Column:
    """Owner rows of all tables, from their per-table layouts (rows and detected columns)."""
    return F.flatten(F.transform(layouts, _table_owner_array))


def table_owner_candidates(tables: Column | str = "tables") -> Column:
    """All owner rows of all tables of a document, in (table, row) order."""
    tbl = F.col(tables) if isinstance(tables, str) else tables
    return table_owner_candidates_from_layouts(_table_layouts(tbl))


# ---------------------------------------------------------------- text layouts
def _layout_candidates(text: Column, block: int, layout: str, pattern: str,
                       groups: tuple[int, ...], prefix: str) -> Column:
    if len(groups) == 2:
        # One scan of the text for whole matches; each short match is split into its two
        # name groups by the same pattern (none of these layouts looks past its match, so
        # re-matching a match gives the same groups).
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        names = F.transform(matches, lambda m: F.concat(
            F.regexp_extract(m, pattern, groups[0]), F.lit(" "),
            F.regexp_extract(m, pattern, groups[1])))
    else:
        names = F.regexp_extract_all(text, F.lit(pattern), F.lit(groups[0]))
    cands = F.transform(names, lambda n, i: _candidate(block, i, name_clean(n), None,
                                                        f"{prefix}:{layout}"))
    return F.filter(cands, lambda c: name_keep(c["name"]))


def text_layout_candidates(text: Column | str = "text",
                           blocks: Iterable[int] = TEXT_BLOCKS + SCAN_BLOCKS) -> Column:
    """Owner rows of the chosen text layouts, in layout order then match order."""
    txt = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    wanted = set(blocks)
    parts = [_layout_candidates(txt, *spec) for spec in TEXT_LAYOUTS if spec[0] in wanted]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def table_else_text_candidates(tables: Column | str = "tables",
                               text: Column | str = "text") -> Column:
    """Table owners when any survive, else the text-layout owners; never a mix."""
    tab = table_owner_candidates(tables)
    return F.when(F.size(tab) > 0, tab).otherwise(text_layout_candidates(text))


# ---------------------------------------------------------------- dedup, classify, score
def dedup_key(name: Column) -> Column:
    """Owner identity: the name lower-cased, then stripped."""
    return ustrip(F.lower(name))


def _keyed_sorted(cands: Column) -> Column:
    """Candidates with their identity ``k`` in front, sorted by (k, block, pos)."""
    return F.array_sort(F.transform(cands, lambda c: F.struct(
        dedup_key(c["name"]).alias("k"), c["block"].alias("block"), c["pos"].alias("pos"),
        c["name"].alias("name"), c["share_percent"].alias("share_percent"),
        c["source"].alias("source"))))


def _first_per_key(keyed: Column) -> Column:
    """From key-sorted candidates keep each key's first one, back in (block, pos) order.

    Comparing every key with its predecessor's is O(n) after the O(n log n) sort.
    """
    prev_keys = F.concat(F.array(F.lit(None).cast("string")),
                         F.transform(keyed, lambda x: x["k"]))
    flagged = F.zip_with(keyed, prev_keys, lambda cur, pk: F.struct(
        cur.alias("cur"), (pk.isNull() | (pk != cur["k"])).alias("first")))
    kept = F.filter(flagged, lambda z: z["cur"].isNotNull() & z["first"])
    return F.array_sort(F.transform(kept, lambda z: _candidate(
        z["cur"]["block"], z["cur"]["pos"], z["cur"]["name"], z["cur"]["share_percent"],
        z["cur"]["source"])))


def dedup_candidates(cands: Column) -> Column:
    """Keep, per owner identity, the candidate with the smallest (block, pos)."""
    return _first_per_key(_keyed_sorted(cands))


def classify_candidates(owners: Column) -> Column:
    """Add ``is_natural_person`` to each owner."""
    return F.transform(owners, lambda o: F.struct(
        o["block"].alias("block"), o["pos"].alias("pos"), o["name"].alias("name"),
        o["share_percent"].alias("share_percent"), o["source"].alias("source"),
        is_natural_person(o["name"]).alias("is_natural_person")))


def natural_count(owners: Column) -> Column:
    """Number of owners classified as natural persons."""
    return F.size(F.filter(owners, lambda o: o["is_natural_person"])).cast("long")


def confidence_points(owners: Column, text: Column) -> Column:
    """Whole points of the five-factor score (before the cap)."""
    n = F.size(owners)
    source_pts = (F.when(F.exists(owners, lambda o: o["source"] == "table"), 30)
                  .when(F.exists(owners, lambda o: o["source"].startswith("regex:")), 15)
                  .otherwise(0))
    share_pts = F.when(F.exists(owners, lambda o: o["share_percent"].isNotNull()), 20).otherwise(0)
    count_pts = F.when((n >= 1) & (n <= 10), 20).when((n >= 11) & (n <= 20), 10).otherwise(0)
    txt = F.coalesce(text, F.lit(""))
    date_pts = F.when(txt.rlike(_STAR_DATE), 15).otherwise(0)
    kw_pts = F.when(F.lower(txt).contains("gesellschafterliste"), 15).otherwise(0)
    return source_pts + share_pts + count_pts + date_pts + kw_pts


def confidence(owners: Column, text: Column) -> Column:
    """Score in [0, 1]: 0 without owners, else min(points, 100) / 100."""
    return F.when(F.size(owners) == 0, F.lit(0.0)).otherwise(
        F.least(confidence_points(owners, text), F.lit(100)).cast("double") / 100.0)


def qualifies(natural: Column, legal: Column, max_natural: int = 2, max_legal: int = 0) -> Column:
    """At most ``max_natural`` natural owners and ``max_legal`` legal ones; none qualifies."""
    return (natural <= max_natural) & (legal <= max_legal)


# ---------------------------------------------------------------- DataFrame operators
# Each stage below is its own projection that names its array. An array used more than
# once by the next stage is then computed once per row: Spark does not inline a costly
# expression into a projection that references it twice.
@functools.lru_cache(maxsize=None)
def _stage_columns() -> dict[str, Column]:
    """The parse stages as column expressions over fixed column names.

    They are built once per process: an expression tree of this size costs about a
    second of driver calls to build, and it never changes.
    """
    return {
        "_meta": _table_layouts(F.col("tables")),
        "_tab": table_owner_candidates_from_layouts(F.col("_meta")),
        "_cands": F.when(F.size("_tab") > 0, F.col("_tab")).otherwise(
            text_layout_candidates("text")),
        "_keyed": _keyed_sorted(F.col("_cands")),
        "_dedup": _first_per_key(F.col("_keyed")),
        "owners": classify_candidates(F.col("_dedup")),
    }


def _with_candidates(filings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Stage 1-2: table owners, then the table-else-text choice as ``_cands``."""
    c = _stage_columns()
    meta = filings.select(*keep, "text", c["_meta"].alias("_meta"))
    staged = meta.select(*keep, "text", c["_tab"].alias("_tab"))
    return staged.select(*keep, "text", c["_cands"].alias("_cands"))


def _with_owners(filings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Stages 3-5: de-duplicated, classified owners as ``owners``."""
    c = _stage_columns()
    staged = _with_candidates(filings, keep)
    keyed = staged.select(*keep, "text", c["_keyed"].alias("_keyed"))
    deduped = keyed.select(*keep, "text", c["_dedup"].alias("_dedup"))
    return deduped.select(*keep, "text", c["owners"].alias("owners"))


def _explode_owners(df: DataFrame, arr: Column, keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per array element.

    ``inline_outer`` plus a NULL filter, not ``inline``: for a plain generator Spark infers
    a ``size(array) > 0`` filter below it and copies the whole array expression into that
    filter, which would parse every document twice.
    """
    staged = df.select(*keep, arr.alias("_arr"))
    return (staged.select(*keep, F.inline_outer("_arr"))
            .where(F.col("block").isNotNull()).select(*keep, *OWNER_FIELDS))


def table_cells(filings: DataFrame) -> DataFrame:
    """Every non-NULL table cell: ``path, block, row, col, cell``."""
    return (filings.select("path", F.posexplode("tables").alias("block", "table"))
            .select("path", "block", F.posexplode("table").alias("row", "cells"))
            .select("path", "block", "row", F.posexplode("cells").alias("col", "cell"))
            .where(F.col("cell").isNotNull())
            .select("path", F.col("block").cast("long"), F.col("row").cast("long"),
                    F.col("col").cast("long"), "cell"))


def table_column_detect(filings: DataFrame) -> DataFrame:
    """Name and share column (0-based) of every non-empty table."""
    t = (filings.select("path", F.posexplode("tables").alias("block", "table"))
         .where(F.size("table") >= 1))
    return t.select("path", F.col("block").cast("long").alias("block"),
                    name_column(F.col("table")).cast("long").alias("name_col"),
                    share_column(F.col("table")).cast("long").alias("share_col"))


def table_owners(filings: DataFrame) -> DataFrame:
    """Owner rows with shares from every extracted table."""
    meta = filings.select("path", _table_layouts(F.col("tables")).alias("_meta"))
    return _explode_owners(meta, table_owner_candidates_from_layouts(F.col("_meta")))


def text_owners(filings: DataFrame) -> DataFrame:
    """Owner rows of the five digital-text layouts (blocks 0-4)."""
    return _explode_owners(filings, text_layout_candidates("text", TEXT_BLOCKS))


def scan_owners(filings: DataFrame) -> DataFrame:
    """Owner rows of the two surname-first scan layouts (blocks 5-6)."""
    return _explode_owners(filings, text_layout_candidates("text", SCAN_BLOCKS))


def layout_union(filings: DataFrame) -> DataFrame:
    """All text-layout rows (blocks 0-6), duplicates kept; the text is scanned in one pass
    per layout and the layouts are concatenated in order."""
    return _explode_owners(filings, text_layout_candidates("text"))


def table_else_text(filings: DataFrame) -> DataFrame:
    """Per filing, its table owners when any survive, else its text-layout owners."""
    return _explode_owners(_with_candidates(filings, ["path"]), F.col("_cands"))


def owner_dedup(filings: DataFrame) -> DataFrame:
    """Per filing, the first candidate of each owner identity, in document order."""
    return _explode_owners(_with_owners(filings, ["path"]), F.col("owners"))


def owner_classify(filings: DataFrame) -> DataFrame:
    """Classification of every table-else-text candidate (before de-duplication)."""
    return (_explode_owners(_with_candidates(filings, ["path"]), F.col("_cands"))
            .select("path", "block", "pos", "name",
                    is_natural_person(F.col("name")).alias("is_natural_person")))


def owner_counts(filings: DataFrame) -> DataFrame:
    """Natural and legal owner counts per filing, 0 and 0 without owners."""
    p = _with_owners(filings, ["path"])
    nat = natural_count(F.col("owners"))
    return p.select("path", nat.alias("natural_persons_count"),
                    (F.size("owners").cast("long") - nat).alias("legal_entities_count"))


def parse_confidence(filings: DataFrame) -> DataFrame:
    """Five-factor confidence of every filing's extraction."""
    p = _with_owners(filings, ["path"])
    return p.select("path", confidence(F.col("owners"), F.col("text")).alias("confidence"))


def qualify_companies(filings: DataFrame, max_natural: int = 2, max_legal: int = 0) -> DataFrame:
    """Whether every filing's owner counts meet the lead thresholds."""
    c = owner_counts(filings)
    return c.select("path", qualifies(F.col("natural_persons_count"),
                                      F.col("legal_entities_count"),
                                      max_natural, max_legal).alias("qualified"))


def document_parse(filings: DataFrame, max_natural: int = 2, max_legal: int = 0,
                   supported: Column | None = None) -> DataFrame:
    """Exactly one parse result per filing, failures and empty documents included.

    ``supported`` (a boolean column over the filing, default: every row) blanks the owners
    of documents that must not be parsed, such as files with an unsupported extension.
    """
    keep = ["path", "company_id", "decode_status"]
    src = filings
    if supported is not None:
        src = filings.withColumn("_ok", supported)
        keep = keep + ["_ok"]
    p = _with_owners(src, keep)
    if supported is not None:
        p = p.withColumn("owners", F.when(F.col("_ok"), F.col("owners"))
                         .otherwise(F.array().cast(T.ArrayType(OWNER_TYPE))))
    natural, columns = _result_columns(max_natural, max_legal)
    return p.select("path", "company_id", "decode_status", "text", "owners", natural).select(*columns)


@functools.lru_cache(maxsize=8)
def _result_columns(max_natural: int, max_legal: int) -> tuple[Column, list[Column]]:
    """The last steps of :func:`document_parse`, built once like the parse stages."""
    legal = F.size("owners").cast("long") - F.col("natural_persons_count")
    return natural_count(F.col("owners")).alias("natural_persons_count"), [
        F.col("path"), F.col("company_id"),
        F.transform("owners", lambda o: F.struct(
            o["name"].alias("name"), o["share_percent"].alias("share_percent"),
            o["is_natural_person"].alias("is_natural_person"),
            o["source"].alias("source"))).alias("shareholders"),
        F.col("natural_persons_count"),
        legal.alias("legal_entities_count"),
        confidence(F.col("owners"), F.col("text")).alias("confidence"),
        qualifies(F.col("natural_persons_count"), legal, max_natural, max_legal).alias("qualified"),
        F.col("decode_status")]


def cell_name_clean(filings: DataFrame) -> DataFrame:
    """Every table cell cleaned as a name."""
    return table_cells(filings).select("path", "block", "row", "col",
                                       name_clean(F.col("cell")).alias("clean"))


def cell_share_normalize(filings: DataFrame) -> DataFrame:
    """Every table cell read as a share."""
    return table_cells(filings).select("path", "block", "row", "col",
                                       share_normalize(F.col("cell")).alias("share"))


def cell_name_noise_filter(filings: DataFrame) -> DataFrame:
    """Every table cell flagged as a plausible owner name or noise."""
    return table_cells(filings).select("path", "block", "row", "col",
                                       name_keep(F.col("cell")).alias("keep"))
