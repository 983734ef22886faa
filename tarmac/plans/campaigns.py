"""Campaign reports: the fact joined to the dimension values of its days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import dimensions, transactions
from tarmac.session import ensure_utc
from tarmac.sources import snapshot_text as st
from tarmac.sources.tables import Tables


def _valid_names(rows: DataFrame, lines: DataFrame, dimension: str, key: str, names: dict[str, int]) -> DataFrame:
    """Add tracked values (by position) of the version that is valid at the end of each row's day."""
    values = F.split("tracked_txt", st.DELIMITER, -1)
    versions = dimensions.delivered_history(lines, dimension).select(
        F.col("key_txt").alias("_key"), "effective_ts", "discontinue_ts",
        *[F.get(values, i).alias(name) for name, i in names.items()])
    midnight = F.date_add("transaction_dt", 1).cast("timestamp")
    valid = ((F.col(key).cast("string") == F.col("_key")) & (F.col("effective_ts") < midnight)
             & (F.col("discontinue_ts") >= midnight))
    return rows.join(versions, valid, "left").drop("_key", "effective_ts", "discontinue_ts")


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks and click rate per campaign, under the names valid that day."""
    ensure_utc(spark)
    t = Tables(spark, root)
    days = transactions.fact_of(t).groupBy("transaction_dt", "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    rows = _valid_names(days, t.snapshot_lines, "campaign", "campaign_id", {"campaign_name": 0, "insertion_order_cd": 1})
    rows = _valid_names(rows, t.snapshot_lines, "insertion_order", "insertion_order_cd",
                        {"insertion_order_name": 0, "owner": 1, "reseller_name": 2})
    rows = _valid_names(rows, t.snapshot_lines, "advertiser", "owner", {"advertiser_name": 0})
    return rows.select("transaction_dt", "campaign_id", "campaign_name", "insertion_order_cd", "insertion_order_name",
                       "reseller_name", "advertiser_name", "impressions", "clicks",
                       F.try_divide(F.col("clicks").cast("double"), "impressions").alias("click_rate"))


def campaign_site_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Sites that each campaign is booked on in the newest archive against those that delivered it."""
    ensure_utc(spark)
    t = Tables(spark, root)
    newest = st.snapshot_stamps(t.snapshot_lines).agg(F.max_by("snapshot_name", "stamp").alias("snapshot_name"))
    booked = (st.parse_member(t.snapshot_lines, "CampaignSite").join(newest, "snapshot_name", "left_semi")
              .select(F.col("campaign_id").alias("_campaign"), F.col("site_cd").alias("_site"), F.lit(True).alias("booked"))
              .distinct())
    delivered = transactions.fact_of(t).groupBy("campaign_id", "site_cd").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    same = F.col("campaign_id").eqNullSafe(F.col("_campaign")) & F.col("site_cd").eqNullSafe(F.col("_site"))
    status = (F.when(F.col("impressions").isNull(), "undelivered").when(F.col("booked").isNull(), "unbooked")
              .otherwise("delivered"))
    return delivered.join(booked, same, "full_outer").select(
        F.coalesce("campaign_id", "_campaign").alias("campaign_id"), F.coalesce("site_cd", "_site").alias("site_cd"),
        status.alias("status"), F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"))
