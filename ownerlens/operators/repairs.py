"""Repairs of the stored tables after failed or repeated work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.operators.updates import COMPANY_COLUMNS, ts


def requeue_failed(companies: DataFrame, stage_log: DataFrame,
                   as_of: dt.datetime | str) -> DataFrame:
    """The companies table with every company whose last download event is an error put back
    into the download queue. The event with the largest id is the last one; companies that
    have a document stay as they are."""
    last = (stage_log.where(F.col("stage") == "download").groupBy("company_id")
            .agg(F.max(F.struct("id", "status")).alias("event"))
            .where(F.col("event.status") == "error").select(F.col("company_id").alias("_failed")))
    failed = (F.col("_failed").isNotNull() & (F.col("dk_downloaded") == F.lit(True))
              & F.col("pdf_path").isNull())
    new = {"dk_downloaded": F.lit(False), "updated_at": ts(as_of)}
    return companies.join(last, companies["id"] == last["_failed"], "left").select(
        *[F.when(failed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
          for c in COMPANY_COLUMNS])


def latest_results(shareholders: DataFrame) -> DataFrame:
    """The owner rows of each company's latest stored result. Rows of one company with the
    same ``created_at`` are one result; equal names within it are kept."""
    repeated = (shareholders.groupBy(F.col("company_id").alias("_company"))
                .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
                .where(F.col("_first") < F.col("_last")))
    outdated = ((F.col("company_id") == F.col("_company")) & (F.col("created_at") < F.col("_last")))
    return shareholders.join(repeated, outdated, "left_anti")


# SQL statements (DuckDB dialect, tables as views) of what the functions above return.
REQUEUE_FAILED_SQL = """
WITH last AS (
  SELECT company_id, arg_max(status, id) AS status FROM stage_log
  WHERE stage = 'download' GROUP BY company_id),
c AS (
  SELECT companies.*, coalesce(last.status = 'error' AND dk_downloaded AND pdf_path IS NULL,
                               false) AS failed
  FROM companies LEFT JOIN last ON last.company_id = companies.id)
SELECT * EXCLUDE (failed) REPLACE (
  dk_downloaded AND NOT failed AS dk_downloaded,
  CASE WHEN failed THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE updated_at END AS updated_at)
FROM c
"""

LATEST_RESULTS_SQL = """
SELECT * FROM shareholders s
WHERE created_at = (SELECT max(created_at) FROM shareholders t WHERE t.company_id = s.company_id)
"""
