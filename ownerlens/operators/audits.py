"""Reports on what lists have yielded and on contradictions in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.operators.extraction import qualifies

FATES = ("unseen", "qualified", "rejected", "unparsed", "no_list", "no_register", "pending")


def list_yield_report(list_files: DataFrame, candidates: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company list: how many different companies it names and how far they have come in the
    screening, by the companies stored before the list is imported."""
    def is_set(name: str):
        return F.coalesce(F.col(f"c.{name}"), F.lit(False))

    stored = (companies.groupBy("name", F.coalesce("register_num", F.lit("")).alias("register_num"))
              .agg(F.min(F.struct("id", "pdf_parsed", "is_qualified", "dk_downloaded", "pdf_path")).alias("c")))
    fate = (F.when(F.col("c").isNull(), "unseen")
            .when(is_set("pdf_parsed"), F.when(is_set("is_qualified"), "qualified").otherwise("rejected"))
            .when(is_set("dk_downloaded"), F.when(F.col("c.pdf_path").isNotNull(), "unparsed").otherwise("no_list"))
            .when(F.col("register_num") == "", "no_register").otherwise("pending"))
    counts = (candidates.select("path", "name", "register_num").distinct()
              .join(stored, ["name", "register_num"], "left").select("path", fate.alias("fate"))
              .groupBy("path").agg(F.count(F.lit(1)).alias("companies"),
                                   *[F.count_if(F.col("fate") == f).alias(f) for f in FATES]))
    return list_files.select("path").join(counts, "path", "left").select(
        "path", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("companies", *FATES)])


def stored_state_audit(companies: DataFrame, shareholders: DataFrame, stage_log: DataFrame) -> DataFrame:
    """One row per company and contradiction between its flags, result, owner rows and events, as
    interrupted or repeated runs leave them."""
    natural = F.coalesce("is_natural_person", F.lit(False))
    owners = shareholders.groupBy("company_id").agg(F.count_if(natural).alias("people"), F.count_if(~natural).alias("firms"))
    events = stage_log.groupBy("company_id").agg(F.bool_or(F.col("stage") == "download").alias("fetched"),
                                                 F.bool_or(F.col("stage") == "parse").alias("read"))
    rows = (companies.withColumnRenamed("id", "company_id").withColumn("known", F.lit(True))
            .join(owners, "company_id", "full").join(events, "company_id", "full"))
    downloaded, parsed, fetched, read = (F.coalesce(c, F.lit(False)) for c in ("dk_downloaded", "pdf_parsed", "fetched", "read"))
    result = [F.col(c) for c in ("natural_persons_count", "legal_entities_count", "parsing_confidence", "is_qualified")]
    people, firms = F.coalesce("people", F.lit(0)), F.coalesce("firms", F.lit(0))
    problems = {
        "missing_event": (downloaded & ~fetched) | (parsed & ~read),
        "early_result": parsed & ~downloaded,
        "missing_result": parsed & F.exists(F.array(*[c.isNull() for c in result]), lambda x: x),
        "leftover_result": ~parsed & (F.coalesce(*[c.cast("string") for c in result]).isNotNull() | (people + firms > 0)),
        "owner_count": parsed & ((people != result[0]) | (firms != result[1])),
        "wrong_verdict": result[3] != qualifies(result[0], result[1]),
    }
    listed = F.when(F.col("known").isNull(), F.array(F.lit("unknown_company"))).otherwise(
        F.array_compact(F.array(*[F.when(test, name) for name, test in problems.items()])))
    return rows.select("company_id", F.explode(listed).alias("problem"))


# SQL statement (DuckDB dialect, tables as views) of the contradictions found.
STORED_STATE_AUDIT_SQL = """
WITH o AS (SELECT company_id, count(*) FILTER (WHERE is_natural_person) AS people,
                  count(*) FILTER (WHERE is_natural_person IS NOT TRUE) AS firms
           FROM shareholders GROUP BY company_id),
r AS (SELECT c.*, coalesce(people, 0) AS people, coalesce(firms, 0) AS firms,
             (natural_persons_count IS NULL)::INT + (legal_entities_count IS NULL)::INT
             + (parsing_confidence IS NULL)::INT + (is_qualified IS NULL)::INT AS missing
      FROM companies c LEFT JOIN o ON o.company_id = c.id)
SELECT DISTINCT company_id, 'unknown_company' AS problem
FROM (SELECT company_id FROM shareholders UNION ALL SELECT company_id FROM stage_log)
WHERE company_id NOT IN (SELECT id FROM companies)
UNION ALL
SELECT id, 'missing_event' FROM r
WHERE (dk_downloaded AND id NOT IN (SELECT company_id FROM stage_log WHERE stage = 'download'))
   OR (pdf_parsed AND id NOT IN (SELECT company_id FROM stage_log WHERE stage = 'parse'))
UNION ALL SELECT id, 'early_result' FROM r WHERE pdf_parsed AND NOT dk_downloaded
UNION ALL SELECT id, 'missing_result' FROM r WHERE pdf_parsed AND missing > 0
UNION ALL SELECT id, 'leftover_result' FROM r WHERE NOT pdf_parsed AND (missing < 4 OR people + firms > 0)
UNION ALL SELECT id, 'owner_count' FROM r
WHERE pdf_parsed AND (people <> natural_persons_count OR firms <> legal_entities_count)
UNION ALL SELECT id, 'wrong_verdict' FROM r
WHERE is_qualified <> (natural_persons_count <= 2 AND legal_entities_count = 0)
"""
