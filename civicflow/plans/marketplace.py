"""Crowd-work marketplace: what task groups pay and what they are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import bucketize
from civicflow.operators.reshape import keyword_counts, signed_flows
from civicflow.tables import read_table

#: Upper ends of the reward bands in cents, and their names.
BANDS = {1: "0.01", 5: "0.02-0.05", 10: "0.06-0.10", 50: "0.11-0.50", 100: "0.51-1.00", 500: "1.01-5.00"}
NO_REWARD, HIGHEST = "0.00", "over 5.00"


def marketplace_reward_bands(spark: SparkSession, root: str) -> DataFrame:
    """Task groups per reward band in dollars, unpaid ones apart, in the order of their value.

    Rewards that were not captured (null or negative) are left out.
    """
    groups = read_table(spark, root, "marketplace_groups").where("reward_cents >= 0")
    band = F.coalesce(bucketize("reward_cents", list(BANDS), list(BANDS.values()), NO_REWARD), F.lit(HIGHEST))
    order = F.array_position(F.array(*map(F.lit, [NO_REWARD, *BANDS.values(), HIGHEST])), F.col("band"))
    counts = groups.groupBy(band.alias("band")).agg(F.count("*").alias("groups"))
    return counts.select(order.cast("int").alias("position"), "band", "groups").orderBy("position")


def marketplace_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many times each keyword is used, most frequent first; case and outer spaces do not count."""
    groups = read_table(spark, root, "marketplace_groups")
    cleaned = groups.select(F.transform("keywords", lambda k: F.lower(F.trim(k))).alias("keywords"))
    return keyword_counts(cleaned, "keywords")


def group_flows(groups: DataFrame) -> DataFrame:
    """Tasks that arrived in and left each group between one crawl and the next.

    The first crawl of a group has no earlier count, so both are null there. Crawls without a count
    are skipped, and those stored twice count once.
    """
    counted = F.filter("observations", lambda o: o["observation_time"].isNotNull() & o["hits_available"].isNotNull())
    seen = groups.select("group_id", F.array_sort(F.array_distinct(counted)).alias("seen"))
    changes = F.transform("seen", lambda o, i: F.struct(
        o["observation_time"].alias("observation_time"),
        (o["hits_available"] - F.get("seen", i - 1)["hits_available"]).alias("change")))
    arrived, completed = signed_flows("change")
    return seen.select("group_id", F.inline(changes)).select(
        "group_id", "observation_time", arrived.alias("arrived"), completed.alias("completed"))


def marketplace_flows(spark: SparkSession, root: str) -> DataFrame:
    """Tasks arrived and completed per group and crawl, and in total per hour and day.

    ``period`` is crawl, hour or day; ``group_id`` is null in the totals.
    """
    flows = group_flows(read_table(spark, root, "marketplace_groups"))
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "observation_time").cast("timestamp_ntz").alias(
        "starts_at")) for p in ("hour", "day")))
    totals = flows.select(F.inline(periods), "arrived", "completed").groupBy("period", "starts_at").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("arrived", "completed")))
    crawls = flows.select(F.lit("crawl").alias("period"), "group_id", F.col("observation_time").alias("starts_at"),
                          "arrived", "completed")
    return crawls.unionByName(totals, allowMissingColumns=True)
