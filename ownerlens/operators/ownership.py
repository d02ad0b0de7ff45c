"""Who is behind the companies: leads in the same hands, and owners behind corporate owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.operators.extraction import dedup_key, qualifies
from ownerlens.operators.graph import components, reach


def lead_owner_groups(companies: DataFrame, shareholders: DataFrame) -> DataFrame:
    """Per qualified lead: ``group_id``, the smallest id of the leads it is connected with through
    natural owners, and the group's numbers of ``leads`` and distinct ``owners``.

    Owners are compared by name without case and outer white space, so namesakes count as one
    person; blank names connect nothing.
    """
    leads = companies.where(F.col("is_qualified") == F.lit(True)).select(F.col("id").alias("company_id"))
    held = (shareholders.where(F.col("is_natural_person") == F.lit(True))
            .select("company_id", dedup_key(F.col("name")).alias("owner")).where("owner != ''")
            .join(leads, "company_id", "left_semi").distinct())
    # Every lead is linked with the first lead of each owner, not with all of the owner's leads.
    first = held.groupBy("owner").agg(F.min("company_id").alias("b"))
    groups = components(held.join(first, "owner").select(F.col("company_id").alias("a"), "b"))
    member = leads.join(groups.withColumnRenamed("node", "company_id"), "company_id", "left").select(
        "company_id", F.coalesce("group", "company_id").alias("group_id"))
    sizes = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("leads"))
    owners = (first.join(member.withColumnRenamed("company_id", "b"), "b")
              .groupBy("group_id").agg(F.count(F.lit(1)).alias("owners")))
    return member.join(sizes, "group_id").join(owners, "group_id", "left").select(
        "company_id", "group_id", "leads", F.coalesce("owners", F.lit(0).cast("long")).alias("owners"))


def ownership_look_through(companies: DataFrame, shareholders: DataFrame, max_natural: int = 2) -> DataFrame:
    """Whether natural persons own a parsed company in the end, seeing through corporate owners
    that are parsed themselves.

    A corporate owner is seen through if exactly one company has its name; circular holdings are
    followed once. ``added`` marks companies that qualify only this way.
    """
    parsed = F.col("pdf_parsed") == F.lit(True)
    known = (companies.groupBy(dedup_key(F.col("name")).alias("owner"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("through"), F.bool_and(F.coalesce(parsed, F.lit(False))).alias("ok"))
             .where("n = 1 and ok").select("owner", "through"))
    held = (shareholders.select("company_id", dedup_key(F.col("name")).alias("owner"),
                                F.coalesce("is_natural_person", F.lit(False)).alias("person")).distinct())
    people, firms = held.where("person").drop("person"), held.where("not person").join(known, "owner", "left")
    through = reach(firms.where("through is not null").select(F.col("company_id").alias("a"), F.col("through").alias("b")))
    own = companies.where(parsed).select(F.col("id").alias("company_id"), "is_qualified")
    # What a company's own owners and those of all companies behind it add up to.
    behind = own.select("company_id", F.col("company_id").alias("b")).union(
        through.select("a", "b").join(own.select(F.col("company_id").alias("a")), "a", "left_semi"))
    loose = people.withColumn("person", F.lit(True)).unionByName(
        firms.where("through is null").select("company_id", "owner", F.lit(False).alias("person")))
    found = (behind.join(loose.withColumnRenamed("company_id", "b"), "b").select("company_id", "owner", "person").distinct()
             .groupBy("company_id").agg(F.count_if("person").alias("natural_owners"), F.count_if(~F.col("person")).alias("unresolved")))
    reached = through.groupBy(F.col("a").alias("company_id")).agg(F.count(F.lit(1)).alias("companies_through"))
    zero = F.lit(0).cast("long")
    out = own.join(reached, "company_id", "left").join(found, "company_id", "left").select(
        "company_id", *[F.coalesce(c, zero).alias(c) for c in ("companies_through", "natural_owners", "unresolved")],
        "is_qualified")
    good = qualifies(F.col("natural_owners"), F.col("unresolved"), max_natural)
    return out.select("company_id", "companies_through", "natural_owners", "unresolved", good.alias("qualified"),
                      (good & ~F.coalesce("is_qualified", F.lit(False))).alias("added"))
