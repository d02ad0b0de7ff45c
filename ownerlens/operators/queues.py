"""Work queues over the stored companies table, and funnel statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerlens.functions import vocab
from ownerlens.operators.sequence import with_sequence


def pending_downloads(companies: DataFrame) -> DataFrame:
    """Not yet attempted and with a register number (white space counts as present)."""
    return companies.where((F.col("dk_downloaded") == F.lit(False))
                           & F.col("register_num").isNotNull() & (F.col("register_num") != ""))


def pending_parsing(companies: DataFrame) -> DataFrame:
    """Attempted, not parsed, with a document path (an empty path counts as set)."""
    return companies.where((F.col("dk_downloaded") == F.lit(True))
                           & (F.col("pdf_parsed") == F.lit(False))
                           & F.col("pdf_path").isNotNull())


QUEUES = {"download": pending_downloads, "parse": pending_parsing}


def validate_limit(n: object) -> int | None:
    """``None`` means no limit; otherwise an integer from 1 to 10,000 (``ValueError``)."""
    if n is None:
        return None
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"limit must be an integer, got {n!r}")
    if n < 1 or n > vocab.MAX_BATCH:
        raise ValueError(f"limit must be between 1 and {vocab.MAX_BATCH}, got {n}")
    return n


def bounded_batch(companies: DataFrame, queue: str, n: object = None) -> DataFrame:
    """The first ``n`` companies of a queue by id (all when ``n`` is None).

    The limit is checked before anything is read. With a limit Spark plans a top-k
    (``TakeOrderedAndProject``): each task keeps its ``n`` smallest ids, so no full sort.
    """
    limit = validate_limit(n)
    if queue not in QUEUES:
        raise ValueError(f"queue must be one of {sorted(QUEUES)}, got {queue!r}")
    q = QUEUES[queue](companies).select(F.lit(queue).alias("queue"), "id")
    if limit is not None:
        q = q.orderBy("id").limit(limit)
    return q


def parse_batch(companies: DataFrame, n: object = None) -> DataFrame:
    """``id`` and ``pdf_path`` of the first ``n`` companies of the parse queue by id (all when
    ``n`` is None)."""
    limit = validate_limit(n)
    q = pending_parsing(companies).select("id", "pdf_path")
    return q if limit is None else q.orderBy("id").limit(limit)


def parse_runs(companies: DataFrame, n: int, runs: int | None = None) -> DataFrame:
    """The parse queue dealt by id into runs of ``n`` companies: ``run`` (from 1), ``id``,
    ``pdf_path`` and the whole row as ``company``; only the first ``runs`` of them, if given."""
    queue = pending_parsing(companies).select("id", "pdf_path", F.struct(*companies.columns).alias("company"))
    ranked = with_sequence(queue, ["id"], "rank")
    dealt = ranked.select(F.ceil(F.col("rank") / F.lit(n)).cast("long").alias("run"), "id", "pdf_path", "company")
    return dealt if runs is None else dealt.where(F.col("run") <= runs)


def download_schedule(companies: DataFrame, n: object = vocab.HOURLY_FETCH_BUDGET) -> DataFrame:
    """Each pending download's position, run number (runs of ``n`` fetches) and start
    offset in seconds, using the per-fetch time of the backlog estimate."""
    size = validate_limit(n)
    if size is None:
        raise ValueError("a run size is required")
    ranked = with_sequence(pending_downloads(companies).select("id"), ["id"], "rank")
    return ranked.select(
        "id", "rank",
        F.ceil(F.col("rank") / F.lit(size)).cast("long").alias("run"),
        ((F.col("rank") - 1) * F.lit(vocab.SECONDS_PER_FETCH)).cast("long").alias("offset_seconds"))


def low_confidence_review(companies: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Parsed companies whose confidence is below ``threshold``, for manual review."""
    return (companies.where((F.col("pdf_parsed") == F.lit(True))
                            & (F.col("parsing_confidence") < F.lit(threshold)))
            .select("id", "name", "register_num", "pdf_path", "parsing_confidence",
                    "is_qualified"))


def funnel_stats(companies: DataFrame) -> DataFrame:
    """One row: total, downloaded, parsed, qualified, and attempted without a path.

    A single aggregate over one scan; each task pre-counts its rows."""
    return companies.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("dk_downloaded") == F.lit(True)).alias("downloaded"),
        F.count_if(F.col("pdf_parsed") == F.lit(True)).alias("parsed"),
        F.count_if(F.col("is_qualified") == F.lit(True)).alias("qualified"),
        F.count_if((F.col("dk_downloaded") == F.lit(True)) & F.col("pdf_path").isNull())
        .alias("no_gl"),
    ).select(*[F.col(c).cast("long") for c in
               ("total", "downloaded", "parsed", "qualified", "no_gl")])


def round_tenth(x: Column) -> Column:
    """A value of 0 or more rounded to the nearest tenth by its exact binary value; only an
    exact half goes to the even tenth (6.25 gives 6.2, 0.45, stored slightly above, 0.5)."""
    tenths = F.floor(x * F.lit(10.0))
    middle = F.lit(2.0) * tenths + F.lit(1.0)
    # x is over the middle of two tenths if 20x > middle. Powers of two times x are exact, and
    # so is the difference near the middle, so no rounding blurs this comparison.
    left, right = F.lit(4.0) * x, middle - F.lit(16.0) * x
    up = (left > right) | ((left == right) & (tenths % 2 == 1))
    return (tenths + F.when(up, 1).otherwise(0)) / F.lit(10.0)


def funnel_rates(stats: DataFrame) -> DataFrame:
    """Add percentages and the download backlog estimate, one decimal, halves to even."""
    def pct(num: str, den: str):
        return round_tenth(F.lit(100.0) * F.col(num) / F.greatest(F.col(den), F.lit(1)))

    hours = (F.col("total") - F.col("downloaded")) * F.lit(vocab.SECONDS_PER_FETCH) / F.lit(3600.0)
    return stats.select(
        "*",
        pct("downloaded", "total").alias("pct_downloaded"),
        pct("parsed", "total").alias("pct_parsed"),
        pct("qualified", "parsed").alias("pct_qualified"),
        round_tenth(hours).alias("backlog_hours"),
        round_tenth(hours / F.lit(24.0)).alias("backlog_days"),
    )


def funnel_rates_eta(companies: DataFrame) -> DataFrame:
    """Funnel percentages and download backlog estimate in one row."""
    return funnel_rates(funnel_stats(companies)).select(
        "pct_downloaded", "pct_parsed", "pct_qualified", "backlog_hours", "backlog_days")


def stats_report(companies: DataFrame) -> DataFrame:
    """Funnel counts together with their percentages and backlog estimate."""
    return funnel_rates(funnel_stats(companies))


# SQL statements (DuckDB dialect, tables as views) of what the queries above return.
PENDING_DOWNLOADS_SQL = """
SELECT * FROM companies
WHERE dk_downloaded = false AND register_num IS NOT NULL AND register_num <> ''
"""

PENDING_PARSING_SQL = """
SELECT * FROM companies
WHERE dk_downloaded = true AND pdf_parsed = false AND pdf_path IS NOT NULL
"""

BOUNDED_BATCH_SQL = """
SELECT 'download' AS queue, id FROM companies
WHERE dk_downloaded = false AND register_num IS NOT NULL AND register_num <> ''
UNION ALL
SELECT 'parse' AS queue, id FROM companies
WHERE dk_downloaded = true AND pdf_parsed = false AND pdf_path IS NOT NULL
"""

DOWNLOAD_SCHEDULE_SQL = """
SELECT id, rank, CAST(ceil(rank / 55.0) AS BIGINT) AS run,
       CAST((rank - 1) * 65 AS BIGINT) AS offset_seconds
FROM (SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS rank
      FROM companies
      WHERE dk_downloaded = false AND register_num IS NOT NULL AND register_num <> '')
"""

LOW_CONFIDENCE_REVIEW_SQL = """
SELECT id, name, register_num, pdf_path, parsing_confidence, is_qualified
FROM companies WHERE pdf_parsed = true AND parsing_confidence < 0.5
"""

FUNNEL_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE dk_downloaded) AS BIGINT) AS downloaded,
       CAST(count(*) FILTER (WHERE pdf_parsed) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE is_qualified) AS BIGINT) AS qualified,
       CAST(count(*) FILTER (WHERE dk_downloaded AND pdf_path IS NULL) AS BIGINT) AS no_gl
FROM companies
"""

FUNNEL_RATES_ETA_SQL = """
WITH s AS (""" + FUNNEL_STATS_SQL + """)
SELECT round_even(100.0 * downloaded / greatest(total, 1), 1) AS pct_downloaded,
       round_even(100.0 * parsed / greatest(total, 1), 1) AS pct_parsed,
       round_even(100.0 * qualified / greatest(parsed, 1), 1) AS pct_qualified,
       round_even((total - downloaded) * 65 / 3600.0, 1) AS backlog_hours,
       round_even((total - downloaded) * 65 / 3600.0 / 24.0, 1) AS backlog_days
FROM s
"""

STATS_REPORT_SQL = """
WITH s AS (""" + FUNNEL_STATS_SQL + """)
SELECT total, downloaded, parsed, qualified, no_gl,
       round_even(100.0 * downloaded / greatest(total, 1), 1) AS pct_downloaded,
       round_even(100.0 * parsed / greatest(total, 1), 1) AS pct_parsed,
       round_even(100.0 * qualified / greatest(parsed, 1), 1) AS pct_qualified,
       round_even((total - downloaded) * 65 / 3600.0, 1) AS backlog_hours,
       round_even((total - downloaded) * 65 / 3600.0 / 24.0, 1) AS backlog_days
FROM s
"""
