"""Delivery control: which deliveries are current, complete, late, pending or to be archived.

Every function is a query over the landing listing (and ledgers) rather than a
loop over bucket objects. The manifest tables are small (two feeds x 24 hours
per member and day), but the functions never collect them: they stay lazy
plans, so the same code handles years of deliveries and many members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.names import FEEDS, SNAPSHOT_NAME, base_name, data_file_parts
from tarmac.sources.landing import expand_manifests


def flag_superseded(manifests: DataFrame) -> DataFrame:
    """Add ``duplicate_manifest_ind``: 'N' for the greatest stamp per feed, member and hour.

    The two feeds never supersede each other. A window over (feed, member, hour)
    holds only the re-sends of one hour, so it stays tiny however large the
    landing folder grows.
    """
    w = Window.partitionBy("feed", "member_id", "transaction_dt", "transaction_hour")
    return manifests.withColumn(
        "duplicate_manifest_ind",
        F.when(F.col("stamp_ts") == F.max("stamp_ts").over(w), F.lit("N")).otherwise(F.lit("Y")))


def current_manifests(manifests: DataFrame) -> DataFrame:
    """Manifests that are the latest delivery of their feed, member and hour."""
    return flag_superseded(manifests).filter(F.col("duplicate_manifest_ind") == "N")


def day_manifest_gate(flagged: DataFrame, day: dt.date) -> DataFrame:
    """Per member with manifests on ``day``: current manifest counts per feed and an ok/error status."""
    day_rows = flagged.filter(F.col("transaction_dt") == F.lit(day))
    current = F.col("duplicate_manifest_ind") == "N"
    out = day_rows.groupBy("member_id").agg(
        F.count_if(current & (F.col("feed") == FEEDS[0])).alias("std_manifests"),
        F.count_if(current & (F.col("feed") == FEEDS[1])).alias("kv_manifests"))
    return out.withColumn("status", F.when((F.col("std_manifests") > 0) & (F.col("kv_manifests") > 0),
                                           F.lit("ok")).otherwise(F.lit("error")))


def next_closed_day(current: DataFrame, processed_days: DataFrame | None = None) -> DataFrame:
    """Per member, the second-newest pending day and its current-manifest count.

    The newest day may still be filling, so it is never chosen; a member with a
    single pending day gives no row. ``processed_days`` (member_id,
    transaction_dt) removes days already loaded.
    """
    pending = current
    if processed_days is not None:
        pending = pending.join(processed_days.select("member_id", "transaction_dt"),
                               ["member_id", "transaction_dt"], "left_anti")
    per_day = pending.groupBy("member_id", "transaction_dt").agg(
        F.count(F.lit(1)).alias("manifest_count"))
    w = Window.partitionBy("member_id").orderBy(F.col("transaction_dt").desc())
    return (per_day.withColumn("day_rank", F.row_number().over(w))
            .filter(F.col("day_rank") == 2)
            .select("member_id", "transaction_dt", "manifest_count"))


def classify_days(current: DataFrame, ledger_days: DataFrame, full_day: int = 48) -> DataFrame:
    """Classify each member day as 'new' (>= ``full_day`` manifests), 'historical' or 'incomplete'.

    The count test comes first, so a complete re-delivery of a loaded day is a
    new load; a short day already in the ledger is a historical reload.
    """
    counts = current.groupBy("member_id", "transaction_dt").agg(
        F.count(F.lit(1)).alias("manifest_count"))
    known = ledger_days.select("member_id", "transaction_dt").distinct() \
        .withColumn("in_ledger", F.lit(True))
    load_type = (F.when(F.col("manifest_count") >= full_day, F.lit("new"))
                 .when(F.col("in_ledger"), F.lit("historical"))
                 .otherwise(F.lit("incomplete")))
    return (counts.join(known, ["member_id", "transaction_dt"], "left")
            .select("member_id", "transaction_dt", "manifest_count", load_type.alias("load_type"))
            .withColumn("historical_file_flag",
                        F.when(F.col("load_type") == "historical", F.lit("Y")).otherwise(F.lit("N"))))


def missing_hours(manifests: DataFrame, day: dt.date) -> DataFrame:
    """Feed hours of ``day`` with no manifest at all, for every member seen that day."""
    day_rows = manifests.filter(F.col("transaction_dt") == F.lit(day))
    grid = (day_rows.select("member_id").distinct()
            .withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS])))
            .withColumn("transaction_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    arrived = day_rows.select("member_id", "feed", "transaction_hour").distinct()
    return (grid.join(arrived, ["member_id", "feed", "transaction_hour"], "left_anti")
            .orderBy("member_id", "feed", "transaction_hour"))


def listed_files(manifests_with_content: DataFrame) -> DataFrame:
    """Every data file listed by the given manifests, with the manifest's columns."""
    return expand_manifests(manifests_with_content)


def check_listed_files(listed: DataFrame, landing: DataFrame) -> DataFrame:
    """Mark each listed file present or missing; missing files of a feed with none present are errors."""
    present_objects = landing.select(F.col("object_name").alias("file_path")).distinct() \
        .withColumn("present", F.lit(True))
    checked = (listed.join(present_objects, "file_path", "left")
               .withColumn("present", F.coalesce(F.col("present"), F.lit(False))))
    feed_ok = checked.groupBy("member_id", "feed").agg(F.max("present").alias("feed_has_file"))
    return (checked.join(feed_ok, ["member_id", "feed"])
            .withColumn("severity", F.when(F.col("present"), F.lit("ok"))
                        .when(F.col("feed_has_file"), F.lit("warning"))
                        .otherwise(F.lit("error")))
            .drop("feed_has_file"))


def late_arrivals(manifests: DataFrame, run_date: dt.date) -> DataFrame:
    """Manifests for a day before yesterday that were delivered yesterday or later."""
    yesterday = F.date_sub(F.lit(run_date), 1)
    return (manifests
            .filter((F.col("transaction_dt") < yesterday) & (F.to_date("stamp_ts") >= yesterday))
            .select("object_name", "member_id", "feed", "transaction_dt", "stamp_ts",
                    F.datediff(F.to_date("stamp_ts"), F.col("transaction_dt")).alias("lateness_days")))


def replay_set(manifests_with_content: DataFrame, landing: DataFrame, day) -> DataFrame:
    """The file set of ``day`` (or a list of days) rebuilt from all its deliveries, re-deduplicated.

    Archived and new deliveries are both in the listing; only files of the
    latest delivery per feed, member and hour that actually exist are kept.
    """
    days = list(day) if isinstance(day, (list, tuple)) else [day]
    day_current = current_manifests(
        manifests_with_content.filter(F.col("transaction_dt").isin(*days)))
    files = expand_manifests(day_current.select(
        "member_id", "feed", "transaction_hour", F.col("object_name").alias("manifest_name"),
        "content"))
    existing = landing.select(F.col("object_name").alias("file_path"))
    return files.join(existing, "file_path", "left_semi").select(
        "member_id", "feed", "transaction_hour", "manifest_name", "file_path")


def archive_plan(flagged_with_content: DataFrame, landing: DataFrame,
                 processed_days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fate of each manifest and each existing listed file: superseded, processed, expired or pending."""
    processed = processed_days.select("member_id", "transaction_dt").distinct() \
        .withColumn("processed", F.lit(True))
    manifest_rows = flagged_with_content.select(
        F.col("object_name"), "member_id", "transaction_dt", "duplicate_manifest_ind")
    files = expand_manifests(flagged_with_content.select(
        "member_id", "transaction_dt", "duplicate_manifest_ind", "content"))
    file_rows = (files.join(landing.select(F.col("object_name").alias("file_path")),
                            "file_path", "left_semi")
                 .select(F.col("file_path").alias("object_name"), "member_id", "transaction_dt",
                         "duplicate_manifest_ind"))
    objects = manifest_rows.unionByName(file_rows)
    # A file listed by several manifests keeps its most protective fate: pending
    # beats archiving, and a current listing beats a superseded one.
    reason = (F.when(F.col("duplicate_manifest_ind") == "Y", F.lit("superseded"))
              .when(F.col("processed"), F.lit("processed"))
              .when(F.col("transaction_dt") < F.lit(cutoff), F.lit("expired"))
              .otherwise(F.lit("pending")))
    rank = (F.when(F.col("reason") == "pending", 0).when(F.col("reason") == "processed", 1)
            .when(F.col("reason") == "expired", 2).otherwise(3))
    planned = (objects.join(processed, ["member_id", "transaction_dt"], "left")
               .withColumn("reason", reason)
               .groupBy("object_name").agg(F.min_by("reason", rank).alias("reason")))
    return planned.withColumn(
        "destination",
        F.when(F.col("reason") == "superseded", F.concat(F.lit("duplicates/"), F.col("object_name")))
        .when(F.col("reason").isin("processed", "expired"), F.concat(F.lit("archive/"), F.col("object_name"))))


def feed_files_of(landing: DataFrame) -> DataFrame:
    """Data-file objects of the feeds with their member, feed, hour and stamp tokens."""
    p = data_file_parts(F.col("object_name"))
    return landing.filter(F.col("object_name").startswith("feeds/")).select(
        "object_name", *[v.alias(k) for k, v in p.items()])


# ---------------------------------------------------------------------------
# Bundles: dimension snapshots (.tar.gz + .tag) and opt-in zips (.zip + .done)

def register_snapshots(landing: DataFrame) -> DataFrame:
    """Snapshot archives by stamp date and stamp; 'N' marks the greatest stamp of its date."""
    base = base_name(F.col("object_name"))
    snaps = (landing.filter(F.col("object_name").startswith("reference/"))
             .select(base.alias("reference_file_name"))
             .filter(F.col("reference_file_name").rlike(SNAPSHOT_NAME)))
    stamp = F.regexp_extract("reference_file_name", SNAPSHOT_NAME, 2)
    snaps = snaps.select(
        "reference_file_name",
        F.to_date(F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss"))).alias("file_name_date"),
        stamp.cast("bigint").alias("file_name_ts_integer"))
    w = Window.partitionBy("file_name_date")
    return (snaps.withColumn("duplicate_reference_ind",
                             F.when(F.col("file_name_ts_integer") == F.max("file_name_ts_integer").over(w),
                                    F.lit("N")).otherwise(F.lit("Y")))
            .withColumn("processed_flag", F.lit("N")))


BUNDLE_KINDS = (("reference/", ".tar.gz", ".tag", "snapshot"),
                ("optin/", ".zip", ".done", "optin"))


def pair_markers(landing: DataFrame) -> DataFrame:
    """Pair each bundle with its marker: 'ready', 'marker_missing' or 'data_missing'.

    A full outer join on the bundle name; a 0-byte marker counts as present.
    """
    name = F.col("object_name")
    data_parts, marker_parts = [], []
    for folder, data_suffix, marker_suffix, kind in BUNDLE_KINDS:
        in_folder = name.startswith(folder)
        data_parts.append(landing.filter(in_folder & name.endswith(data_suffix)).select(
            F.expr(f"substring(object_name, {len(folder) + 1})").alias("bundle_name"),
            F.lit(kind).alias("bundle_kind")))
        marker_parts.append(landing.filter(in_folder & name.endswith(data_suffix + marker_suffix)).select(
            F.expr(f"substring(object_name, {len(folder) + 1}, "
                   f"length(object_name) - {len(folder) + len(marker_suffix)})").alias("bundle_name"),
            F.lit(kind).alias("bundle_kind")))
    data = data_parts[0].unionByName(data_parts[1]).withColumn("has_data", F.lit(True))
    markers = marker_parts[0].unionByName(marker_parts[1]).withColumn("has_marker", F.lit(True))
    paired = data.join(markers, ["bundle_name", "bundle_kind"], "full_outer")
    status = (F.when(F.col("has_data") & F.col("has_marker"), F.lit("ready"))
              .when(F.col("has_data"), F.lit("marker_missing"))
              .otherwise(F.lit("data_missing")))
    return paired.select("bundle_name", "bundle_kind", status.alias("status"))


def next_pending_snapshot(registered: DataFrame, pairs: DataFrame,
                          processed: DataFrame | None = None) -> DataFrame:
    """The oldest ready, non-duplicate, unprocessed snapshot (one row, or none)."""
    ready = pairs.filter((F.col("bundle_kind") == "snapshot") & (F.col("status") == "ready")) \
        .select(F.col("bundle_name").alias("reference_file_name"))
    cands = registered.filter(F.col("duplicate_reference_ind") == "N") \
        .join(ready, "reference_file_name", "left_semi")
    if processed is not None:
        cands = cands.join(processed.select("reference_file_name"), "reference_file_name", "left_anti")
    return cands.orderBy("file_name_ts_integer", "reference_file_name").limit(1) \
        .select("reference_file_name", "file_name_ts_integer")


def optin_bundles(landing: DataFrame) -> DataFrame:
    """Opt-in bundle objects (``optin/*_csv.zip``) with their base names."""
    name = F.col("object_name")
    return landing.filter(name.startswith("optin/") & name.endswith("_csv.zip")).select(
        base_name(name).alias("bundle_name"), "object_name")


def register_bundles(landing: DataFrame, member_lines: DataFrame) -> DataFrame:
    """Ledger rows for opt-in bundles ('Y', 'N') and their members ('N', 'N/A').

    ``customer_id`` is the second '_' token of the bundle name, 0 when not an
    integer; ``member_count`` is the distinct member count of a bundle.
    """
    bundles = optin_bundles(landing).select("bundle_name")
    cust = F.coalesce(F.get(F.split("bundle_name", "_"), 1).try_cast("int"), F.lit(0))
    members = member_lines.select("bundle_name", "member_name").distinct()
    counts = members.groupBy("bundle_name").agg(F.count(F.lit(1)).alias("member_count"))
    outer = (bundles.join(counts, "bundle_name", "left")
             .select(F.col("bundle_name").alias("file_name"), F.lit("Y").alias("outer_file_flag"),
                     F.lit("N").alias("processed_flag"), cust.alias("customer_id"),
                     F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count")))
    inner = (members.join(bundles, "bundle_name", "left_semi")
             .select(F.concat_ws("/", "bundle_name", "member_name").alias("file_name"),
                     F.lit("N").alias("outer_file_flag"), F.lit("N/A").alias("processed_flag"),
                     cust.alias("customer_id"), F.lit(None).cast("bigint").alias("member_count")))
    return outer.unionByName(inner)


def next_pending_bundle(landing: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """The ready opt-in bundle with the smallest name that is not processed yet."""
    ready = (pair_markers(landing)
             .filter((F.col("bundle_kind") == "optin") & (F.col("status") == "ready")))
    cands = optin_bundles(landing).join(ready, "bundle_name", "left_semi")
    if processed is not None:
        cands = cands.join(processed.select(F.col("file_name").alias("bundle_name")),
                           "bundle_name", "left_anti")
    return cands.select(F.col("bundle_name").alias("file_name")).orderBy("file_name").limit(1)


def mark_processed(ledger: DataFrame, loaded: DataFrame, keys: list[str], run_ts: dt.datetime,
                   flag_col: str = "processed_flag", ts_col: str = "load_ts") -> DataFrame:
    """Set the processed flag and time on ledger rows whose keys were loaded; others unchanged.

    A loaded key missing from the ledger adds no row (left join from the ledger).
    """
    hits = loaded.select(*keys).distinct().withColumn("_hit", F.lit(True))
    out = ledger.join(hits, keys, "left")
    return (out.withColumn(flag_col, F.when(F.col("_hit"), F.lit("Y")).otherwise(F.col(flag_col)))
            .withColumn(ts_col, F.when(F.col("_hit"), F.lit(run_ts).cast("timestamp"))
                        .otherwise(F.col(ts_col)))
            .select(*ledger.columns))
