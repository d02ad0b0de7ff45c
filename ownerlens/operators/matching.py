"""Register search planning: courts, states, directory entries and ranked choices.

The register site is searched by type, number and court; among its hits and a company's
filed documents one is chosen by preference tiers. Here those choices are made for whole
tables: each tier is a column expression, and "first best" is a ``min(struct(tier, pos,
...))`` aggregate per company, which Spark pre-aggregates map-side. A company holding a
large share of all rows therefore never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.functions import vocab
from ownerlens.functions.registers import city_to_court, register_key_split
from ownerlens.functions.text import contains_any, document_key
from ownerlens.operators.queues import pending_downloads


def city_courts(companies: DataFrame) -> DataFrame:
    """Register court of every distinct non-NULL city."""
    cities = companies.where(F.col("city").isNotNull()).select("city").distinct()
    return cities.select("city", city_to_court(F.col("city")).alias("court"))


def court_states(court: Column) -> Column:
    """Federal states to search for a court (an ``array<string>``).

    First the state of the first city key contained in the lower-cased court, then the
    first state name contained in it, else the fallback pair; an empty court gets the pair.
    """
    c = F.lower(F.coalesce(court, F.lit("")))
    out = None
    for state, keys in vocab.STATE_CITY_KEYS:
        for key in keys:
            cond = c.contains(F.lit(key))
            out = F.when(cond, F.lit(state)) if out is None else out.when(cond, F.lit(state))
    for state in vocab.STATES_ALPHABETICAL:
        out = out.when(c.contains(F.lit(state.lower())), F.lit(state))
    found = out.otherwise(F.lit(None))
    fallback = F.array(*[F.lit(s) for s in vocab.FALLBACK_STATES])
    return F.when((c != "") & found.isNotNull(), F.array(found)).otherwise(fallback)


def court_to_state(companies: DataFrame) -> DataFrame:
    """Federal states to search for every distinct court (NULL as '')."""
    courts = companies.select(F.coalesce(F.col("court"), F.lit("")).alias("court")).distinct()
    return courts.select("court", court_states(F.col("court")).alias("states"))


def directory_match(courts: DataFrame, directory: DataFrame) -> DataFrame:
    """For each distinct non-empty court: the directory entry with the smallest ``pos``
    whose lower-cased text contains the lower-cased court; NULL when none does."""
    cs = (courts.where(F.col("court").isNotNull() & (F.col("court") != ""))
          .select("court").distinct())
    # The site's list of courts is one value in page order, which each court searches in place.
    entries = directory.agg(F.array_sort(F.collect_list(F.struct(
        "pos", "entry", F.lower("entry").alias("lower"))))).scalar()
    hits = F.filter("_entries", lambda e: e["lower"].contains(F.lower(F.col("court"))))
    return (cs.select("court", entries.alias("_entries")).select("court", F.get(hits, F.lit(0)).alias("m"))
            .select("court", "m.entry", "m.pos"))


def court_directory_match(companies: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory entry of every distinct non-empty company court."""
    return directory_match(companies.select("court"), directory)


def register_key_table(companies: DataFrame) -> DataFrame:
    """Type, digits and suffix of every company's register number."""
    k = register_key_split(F.col("register_num"))
    return companies.select("id", k["reg_type"].alias("reg_type"), k["digits"].alias("digits"),
                            k["suffix"].alias("suffix"))


def document_keys(companies: DataFrame) -> DataFrame:
    """Safe storage name, or rejection reason, of every company's document."""
    k = document_key(F.col("register_num"))
    return companies.select("id", k["key"].alias("key"), k["error"].alias("error"))


def search_tier(row_text: Column, wanted_type: Column, court: Column) -> Column:
    """Preference tier of a search hit (1 best, NULL never chosen)."""
    t = F.upper(row_text)
    has_type = t.contains(wanted_type)
    court_lc = F.lower(F.coalesce(court, F.lit("")))
    # lower(upper(x)) is not lower(x) ("ß" becomes "ss"); the identity substring keeps the
    # optimizer from folding the two case conversions into one.
    court_hit = (court_lc != "") & F.lower(F.substring(t, 1, 2147483647)).contains(court_lc)
    wrong = contains_any(t, [f"{w} " for w in vocab.WRONG_REGISTER_TYPES]
                         + [f" {w}" for w in vocab.WRONG_REGISTER_TYPES])
    court_only = (court_lc != "") & F.lower(row_text).contains(court_lc)
    return (F.when(has_type & court_hit & ~wrong, 1).when(has_type & ~wrong, 2)
            .when(court_only, 3).when(~wrong, 4))


def best_search_result(search_results: DataFrame, companies: DataFrame) -> DataFrame:
    """One hit per company: smallest tier, then smallest position."""
    c = companies.select(
        F.col("id").alias("company_id"),
        F.coalesce(register_key_split(F.col("register_num"))["reg_type"], F.lit("HRB"))
        .alias("_type"),
        F.col("court").alias("_court"))
    j = search_results.join(c, "company_id", "left")
    tiered = j.select("company_id", "pos", "row_text",
                      search_tier(F.col("row_text"), F.coalesce(F.col("_type"), F.lit("HRB")),
                                  F.col("_court")).alias("tier"))
    best = (tiered.where(F.col("tier").isNotNull())
            .groupBy("company_id").agg(F.min(F.struct("tier", "pos", "row_text")).alias("m")))
    return best.select("company_id", F.col("m.pos").alias("pos"),
                       F.col("m.row_text").alias("row_text"),
                       F.col("m.tier").cast("long").alias("tier"))


def list_entry_tier(label: Column) -> Column:
    """Preference tier of a filed-document label (1 best, NULL never chosen)."""
    dated = label.rlike(r"(?U)\d{2}[./]\d{2}[./]\d{4}")
    out = None
    for i, text in enumerate(vocab.DATED_LIST_LABELS, start=1):
        cond = dated & label.contains(F.lit(text))
        out = F.when(cond, i) if out is None else out.when(cond, i)
    tier = len(vocab.DATED_LIST_LABELS) + 1
    out = out.when(dated & contains_any(label, vocab.DATED_GENERIC_WORDS), tier)
    for i, text in enumerate(vocab.UNDATED_LIST_LABELS, start=tier + 1):
        out = out.when(label.contains(F.lit(text)), i)
    return out


def best_list_entry(entries: DataFrame) -> DataFrame:
    """Per company, the visible entry with the smallest tier, then smallest position."""
    tiered = (entries.where(F.col("visible") == F.lit(True))
              .select("company_id", "pos", "label", list_entry_tier(F.col("label")).alias("tier"))
              .where(F.col("tier").isNotNull()))
    best = tiered.groupBy("company_id").agg(F.min(F.struct("tier", "pos", "label")).alias("m"))
    return best.select("company_id", F.col("m.pos").alias("pos"),
                       F.col("m.label").alias("label"), F.col("m.tier").cast("long").alias("tier"))


def search_request_build(companies: DataFrame, directory: DataFrame) -> DataFrame:
    """The register search request of every company in the download queue."""
    q = pending_downloads(companies)
    k = register_key_split(F.col("register_num"))
    req = q.select("id", k["reg_type"].alias("reg_type"), k["digits"].alias("digits"),
                   k["suffix"].alias("suffix"),
                   F.coalesce(F.col("court"), F.lit("")).alias("court"))
    req = req.withColumn("valid", F.col("reg_type").isNotNull()) \
        .withColumn("states", court_states(F.col("court")))
    entries = directory_match(req.select("court"), directory).select(
        F.col("court").alias("_c"), "entry")
    j = req.join(entries, req["court"] == F.col("_c"), "left")
    return j.select("id", "reg_type", "digits", "suffix", "valid", "court", "states", "entry")


def fetch_target_choice(search_results: DataFrame, entries: DataFrame,
                        companies: DataFrame) -> DataFrame:
    """Chosen hit and chosen list entry per company; fetchable when both exist."""
    ids = (search_results.select("company_id")
           .unionByName(entries.select("company_id")).distinct())
    hit = best_search_result(search_results, companies).select(
        "company_id", F.col("pos").alias("hit_pos"), F.col("tier").alias("hit_tier"))
    ent = best_list_entry(entries).select(
        "company_id", F.col("pos").alias("entry_pos"), F.col("label").alias("entry_label"),
        F.col("tier").alias("entry_tier"))
    j = ids.join(hit, "company_id", "left").join(ent, "company_id", "left")
    return j.select("company_id", "hit_pos", "hit_tier", "entry_pos", "entry_label", "entry_tier",
                    (F.col("hit_pos").isNotNull() & F.col("entry_pos").isNotNull())
                    .alias("fetchable"))


# SQL statements (DuckDB dialect, tables as views) of what the queries above return.
BEST_LIST_ENTRY_SQL = """
WITH t AS (
  SELECT company_id, pos, label,
    CASE """ + "\n    ".join(
    [f"WHEN regexp_matches(label, '\\d{{2}}[./]\\d{{2}}[./]\\d{{4}}') "
     f"AND contains(label, '{x}') THEN {i}"
     for i, x in enumerate(vocab.DATED_LIST_LABELS, start=1)]
    + ["WHEN regexp_matches(label, '\\d{2}[./]\\d{2}[./]\\d{4}') "
       "AND (contains(label, 'Gesellschafter') OR contains(label, 'shareholders')) THEN 9"]
    + [f"WHEN contains(label, '{x}') THEN {i}"
       for i, x in enumerate(vocab.UNDATED_LIST_LABELS, start=10)]) + """
    END AS tier
  FROM document_entries WHERE visible)
SELECT company_id, pos, label, CAST(tier AS BIGINT) AS tier FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY tier, pos) AS r
  FROM t WHERE tier IS NOT NULL) WHERE r = 1
"""

COURT_DIRECTORY_MATCH_SQL = """
WITH c AS (SELECT DISTINCT court FROM companies WHERE court IS NOT NULL AND court <> '')
SELECT court, entry, pos FROM (
  SELECT c.court, d.entry, d.pos,
         row_number() OVER (PARTITION BY c.court ORDER BY d.pos) AS r
  FROM c LEFT JOIN court_directory d ON contains(lower(d.entry), lower(c.court)))
WHERE r = 1
"""

CITY_TO_COURT_SQL = """
SELECT city, CASE """ + " ".join(
    f"WHEN contains(lower(city), '{k}') THEN '{v}'" for k, v in vocab.CITY_COURTS) + """
  ELSE city END AS court
FROM (SELECT DISTINCT city FROM companies WHERE city IS NOT NULL)
"""

_WRONG_SQL = " OR ".join(
    f"contains(upper(replace(s.row_text, 'ß', 'ss')), '{w}')"
    for t in vocab.WRONG_REGISTER_TYPES for w in (f"{t} ", f" {t}"))

BEST_SEARCH_RESULT_SQL = """
WITH c AS (
  SELECT id AS company_id,
         coalesce(nullif(regexp_extract(upper(trim(coalesce(register_num, ''))),
                                        '^(HRB|HRA|GNR|VR|PR)\\s*(\\d+)\\s*([A-Z])?', 1), ''),
                  'HRB') AS wanted,
         lower(coalesce(court, '')) AS court
  FROM companies),
t AS (
  SELECT s.company_id, s.pos, s.row_text,
         contains(upper(replace(s.row_text, 'ß', 'ss')), coalesce(c.wanted, 'HRB')) AS has_type,
         coalesce(c.court, '') <> ''
           AND contains(lower(upper(replace(s.row_text, 'ß', 'ss'))), c.court) AS court_hit,
         coalesce(c.court, '') <> '' AND contains(lower(s.row_text), c.court) AS court_only,
         (""" + _WRONG_SQL + """) AS wrong
  FROM search_results s LEFT JOIN c ON c.company_id = s.company_id),
r AS (
  SELECT company_id, pos, row_text,
         CASE WHEN has_type AND court_hit AND NOT wrong THEN 1
              WHEN has_type AND NOT wrong THEN 2
              WHEN court_only THEN 3
              WHEN NOT wrong THEN 4 END AS tier
  FROM t)
SELECT company_id, pos, row_text, CAST(tier AS BIGINT) AS tier FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY tier, pos) AS rn
  FROM r WHERE tier IS NOT NULL) WHERE rn = 1
"""

_KEY_SQL = "'^(HRB|HRA|GNR|VR|PR)\\s*(\\d+)\\s*([A-Z])?'"

REGISTER_KEY_SPLIT_SQL = """
SELECT id,
       CASE WHEN regexp_matches(u, """ + _KEY_SQL + """) THEN regexp_extract(u, """ + _KEY_SQL + """, 1) END AS reg_type,
       CASE WHEN regexp_matches(u, """ + _KEY_SQL + """) THEN regexp_extract(u, """ + _KEY_SQL + """, 2) END AS digits,
       CASE WHEN regexp_matches(u, """ + _KEY_SQL + """)
            THEN nullif(regexp_extract(u, """ + _KEY_SQL + """, 3), '') END AS suffix
FROM (SELECT id, upper(trim(coalesce(register_num, ''))) AS u FROM companies)
"""

FETCH_TARGET_CHOICE_SQL = """
WITH ids AS (SELECT company_id FROM search_results UNION SELECT company_id FROM document_entries),
     h AS (""" + BEST_SEARCH_RESULT_SQL + """),
     e AS (""" + BEST_LIST_ENTRY_SQL + """)
SELECT ids.company_id, h.pos AS hit_pos, h.tier AS hit_tier, e.pos AS entry_pos,
       e.label AS entry_label, e.tier AS entry_tier,
       (h.pos IS NOT NULL AND e.pos IS NOT NULL) AS fetchable
FROM ids LEFT JOIN h USING (company_id) LEFT JOIN e USING (company_id)
"""

_STATE_CASES = " ".join(
    [f"WHEN contains(c, '{k}') THEN '{state}'" for state, keys in vocab.STATE_CITY_KEYS
     for k in keys]
    + [f"WHEN contains(c, '{s.lower()}') THEN '{s}'" for s in vocab.STATES_ALPHABETICAL])

COURT_TO_STATE_SQL = """
SELECT court,
       CASE WHEN c <> '' AND found IS NOT NULL THEN [found]
            ELSE ['""" + "', '".join(vocab.FALLBACK_STATES) + """'] END AS states
FROM (
  SELECT court, c, CASE """ + _STATE_CASES + """ END AS found
  FROM (SELECT DISTINCT coalesce(court, '') AS court, lower(coalesce(court, '')) AS c
        FROM companies))
"""
