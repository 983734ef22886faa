"""Dimension load: full snapshot archives into eight history-keeping dimensions.

Query functions ``name(spark, root)`` expose the steps; :func:`run_dimension_load`
is the job: it registers landed archives, keeps the ready ones, checks their
members and row counts (an archive with a finding publishes nothing), parses
and conforms the members, builds every dimension's history with false closes
repaired, writes an exception extract of the repaired versions, purges old
closed versions and writes each history as a new table version.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delivery, scd
from tarmac.operators.dml import write_version
from tarmac.session import cut_lineage, ensure_utc, new_work_dir
from tarmac.sources import snapshot_text as st
from tarmac.sources.tables import Tables

# The ten members every archive must hold, each with a row-count sidecar.
REQUIRED_MEMBERS = ["Advertiser", "AllCategories", "Campaign", "CampaignSite", "CampaignTargeting",
                    "Creative", "CreativePosition", "InsertionOrder", "SearchtermTargetingVars", "Site"]
EXCEPTION_ROWS_PER_FILE = 100_000
RETENTION_MONTHS = 37
RESELLER = "GLOBETRAX"
DIFF_PAIR = ("ADSERVER_PRD_20260201043000_REFERENCE.tar.gz", "ADSERVER_PRD_20260204041500_REFERENCE.tar.gz")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, root).snapshot_lines


# ---------------------------------------------------------------------------
# Registration and checks

def register_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives by stamp date; duplicates of a date flagged, latest stamp kept."""
    ensure_utc(spark)
    return delivery.register_snapshots(Tables(spark, root).landing_files)


def marker_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Landed bundles (snapshots and opt-in zips) paired with their marker files."""
    ensure_utc(spark)
    return delivery.pair_markers(Tables(spark, root).landing_files)


def next_pending_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The oldest ready, non-duplicate snapshot that is not processed yet."""
    ensure_utc(spark)
    landing = Tables(spark, root).landing_files
    return delivery.next_pending_snapshot(delivery.register_snapshots(landing),
                                          delivery.pair_markers(landing))


def member_check(lines: DataFrame, required: list[str] = REQUIRED_MEMBERS,
                 archives: DataFrame | None = None) -> DataFrame:
    """Per archive, required ``.txt`` members that are missing, or present without their ``.aud``.

    ``archives`` names the archives to check, which may have no lines; by default those with lines.
    """
    archives = lines.select("snapshot_name").distinct() if archives is None else archives
    wanted = archives.withColumn("member", F.explode(F.array(*[F.lit(m) for m in required])))
    have = lines.select("snapshot_name", "member_name").distinct().withColumn("_have", F.lit(True))
    txt = have.select("snapshot_name", F.col("member_name").alias("_txt"), F.col("_have").alias("_has_txt"))
    aud = have.select("snapshot_name", F.col("member_name").alias("_aud"), F.col("_have").alias("_has_aud"))
    j = (wanted.withColumn("_txt", F.concat("member", F.lit(".txt")))
         .withColumn("_aud", F.concat("member", F.lit(".txt.aud")))
         .join(txt, ["snapshot_name", "_txt"], "left").join(aud, ["snapshot_name", "_aud"], "left"))
    finding = (F.when(F.col("_has_txt").isNull(), F.lit("missing_file"))
               .when(F.col("_has_aud").isNull(), F.lit("missing_count")))
    return (j.select("snapshot_name", F.col("_txt").alias("member_name"), finding.alias("finding"))
            .filter(F.col("finding").isNotNull()))


def row_count_check(lines: DataFrame) -> DataFrame:
    """``.txt`` members whose newline count minus one differs from the count in their ``.aud``."""
    s = st.member_summaries(lines)
    txt = s.filter(F.col("member_name").endswith(".txt")).select(
        "snapshot_name", "member_name", (F.col("newlines") - 1).cast("bigint").alias("counted_rows"))
    aud = s.filter(F.col("member_name").endswith(".txt.aud")).select(
        "snapshot_name", F.regexp_replace("member_name", r"\.aud$", "").alias("member_name"),
        F.trim(st.clean_line(F.col("first_line"))).try_cast("bigint").alias("declared_rows"))
    return (txt.join(aud, ["snapshot_name", "member_name"])
            .filter(~F.col("counted_rows").eqNullSafe(F.col("declared_rows"))))


def snapshot_member_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing required files and missing count sidecars per archive."""
    return member_check(_lines(spark, root))


def snapshot_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files whose data-row count disagrees with their sidecar."""
    return row_count_check(_lines(spark, root))


# ---------------------------------------------------------------------------
# Parsing and conforming

def parse_campaign_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the Campaign file of every archive."""
    return st.parse_member(_lines(spark, root), "Campaign")


def repair_timestamps(text, pivot: int = 70):
    """``dd-mm-yy hh.mm.ss`` as a UTC timestamp: dots become colons, ``yy`` below ``pivot`` is 20yy."""
    pat = r"^([0-9]{2})-([0-9]{2})-([0-9]{2}) ([0-9]{2})[.:]([0-9]{2})[.:]([0-9]{2})$"
    yy = F.regexp_extract(text, pat, 3).try_cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%s-%s %s:%s:%s", year, F.regexp_extract(text, pat, 2),
                          F.regexp_extract(text, pat, 1), F.regexp_extract(text, pat, 4),
                          F.regexp_extract(text, pat, 5), F.regexp_extract(text, pat, 6))
    return F.when(text.rlike(pat), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss")))


def categories(lines: DataFrame) -> DataFrame:
    """Categories with both dotted timestamps repaired."""
    cats = st.parse_member(lines, "AllCategories")
    return cats.select("snapshot_name", "category_cd", "category_name", "parent_cd",
                       repair_timestamps(F.col("created_ts")).alias("created_ts"),
                       repair_timestamps(F.col("updated_ts")).alias("updated_ts"))


def category_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Category rows with their two repaired timestamps."""
    return categories(_lines(spark, root)).select("snapshot_name", "category_cd", "created_ts", "updated_ts")


def conform_creatives(lines: DataFrame) -> DataFrame:
    """Creatives joined to their positions per archive, as comparable creative rows."""
    cr = st.parse_member(lines, "Creative")
    pos = st.parse_member(lines, "CreativePosition")
    return (cr.join(pos, ["snapshot_name", "creative_id"])
            .select("snapshot_name", "creative_id", "campaign_cd", "site_cd", "page_cd", "position_cd",
                    "creative_name", "width", "height").distinct())


def conformed_creatives(spark: SparkSession, root: str) -> DataFrame:
    """Creative dimension rows of every archive (creative joined to position)."""
    return conform_creatives(_lines(spark, root))


def conform_campaigns(lines: DataFrame) -> DataFrame:
    """Campaign rows of every archive."""
    return st.parse_member(lines, "Campaign")


CONFORM = {
    "campaign": (scd.CAMPAIGN, conform_campaigns),
    "insertion_order": (scd.INSERTION_ORDER, lambda lines: st.parse_member(lines, "InsertionOrder")),
    "creative": (scd.CREATIVE, conform_creatives),
    "advertiser": (scd.ADVERTISER, lambda lines: st.parse_member(lines, "Advertiser")),
    "campaign_targeting": (scd.CAMPAIGN_TARGETING, lambda lines: st.parse_member(lines, "CampaignTargeting")),
    "searchterm_targeting_vars": (scd.SEARCHTERM_TARGETING_VARS,
                                  lambda lines: st.parse_member(lines, "SearchtermTargetingVars")),
    "site": (scd.SITE, lambda lines: st.parse_member(lines, "Site")),
    "categories": (scd.CATEGORIES, categories),
}


def campaign_snapshot_diff(spark: SparkSession, root: str, old: str = DIFF_PAIR[0],
                           new: str = DIFF_PAIR[1]) -> DataFrame:
    """Campaigns new, updated or deleted between two archives."""
    camp = conform_campaigns(_lines(spark, root))
    return scd.diff_snapshot(camp.filter(F.col("snapshot_name") == old),
                             camp.filter(F.col("snapshot_name") == new), scd.CAMPAIGN)


# ---------------------------------------------------------------------------
# Histories

def history_of(lines: DataFrame, dimension: str, repair: bool,
               used: DataFrame | None = None) -> DataFrame:
    """One dimension's history over the used archives of ``lines``."""
    spec, conform = CONFORM[dimension]
    used = st.used_snapshots(lines) if used is None else used
    return scd.build_history(conform(lines), used, spec, repair=repair)


def campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Campaign versions from applying every used archive in stamp order, without repair."""
    return history_of(_lines(spark, root), "campaign", repair=False)


# The member that each dimension's delivered values come from, and its number of key columns.
DELIVERED = {"advertiser": ("Advertiser", 1), "campaign": ("Campaign", 1), "campaign_targeting": ("CampaignTargeting", 5),
             "insertion_order": ("InsertionOrder", 1), "searchterm_targeting_vars": ("SearchtermTargetingVars", 1),
             "site": ("Site", 1), "categories": ("AllCategories", 1)}
DIMENSIONS = [*DELIVERED, "creative"]
UNREPAIRED = ("site", "categories")


def _delivered(lines: DataFrame, member: str) -> DataFrame:
    """Data rows of a member with their line number and values as delivered; missing values are ''."""
    parts = F.split(st.clean_line(F.col("line_txt")), st.DELIMITER, -1)
    names = [name for name, _ in st.columns_of(st.SNAPSHOT_FILES[member])]
    return lines.filter((F.col("member_name") == f"{member}.txt") & (F.col("line_no") > 1)).select(
        "snapshot_name", "line_no", *[F.coalesce(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)])


def delivered_rows(lines: DataFrame, dimension: str) -> DataFrame:
    """``snapshot_name, key_txt, tracked_txt``: one dimension's rows by their delivered values, joined by '|^'.

    Where a key repeats within an archive, its last line counts.
    """
    if dimension == "creative":
        place = _delivered(lines, "CreativePosition").withColumnRenamed("line_no", "place_no")
        rows = _delivered(lines, "Creative").join(place, ["snapshot_name", "creative_id"])
        keys, tracked, order = scd.CREATIVE.keys, scd.CREATIVE.tracked, F.struct("line_no", "place_no")
    else:
        member, n = DELIVERED[dimension]
        rows, order = _delivered(lines, member), F.col("line_no")
        if dimension == "categories":
            rows = rows.withColumns({c: F.replace(c, F.lit("."), F.lit(":")) for c in ("created_ts", "updated_ts")})
        columns = [c for c in rows.columns if c not in ("snapshot_name", "line_no")]
        keys, tracked = columns[:n], columns[n:]
    return (rows.select("snapshot_name", F.concat_ws("|^", *keys).alias("key_txt"),
                        F.concat_ws("|^", *tracked).alias("tracked_txt"), order.alias("order"))
            .groupBy("snapshot_name", "key_txt").agg(F.max_by("tracked_txt", "order").alias("tracked_txt")))


def members_of_dimension(dimension: str) -> list[str]:
    """The archive members that a dimension needs."""
    members = ["Creative", "CreativePosition"] if dimension == "creative" else [DELIVERED[dimension][0]]
    return [f"{member}.txt" for member in members]


def delivered_history(lines: DataFrame, dimension: str) -> DataFrame:
    """One dimension's history by its delivered values; archives without the dimension's members are passed over."""
    members = members_of_dimension(dimension)
    complete = (lines.filter(F.col("member_name").isin(members)).groupBy("snapshot_name")
                .agg(F.count_distinct("member_name").alias("n")).filter(F.col("n") == len(members)))
    return scd.build_history(delivered_rows(lines, dimension), st.used_snapshots(complete),
                             scd.DimensionSpec(dimension, ("key_txt",), ("tracked_txt",)), repair=dimension not in UNREPAIRED)


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of all eight dimensions with their delivered values and validity."""
    lines = _lines(spark, root)
    return reduce(DataFrame.unionByName, [
        delivered_history(lines, name).select(F.lit(name).alias("dimension"), "*") for name in DIMENSIONS])


def false_closes_of(lines: DataFrame, dimension: str = "campaign") -> DataFrame:
    """Versions falsely closed by an incomplete archive."""
    spec, conform = CONFORM[dimension]
    used = st.used_snapshots(lines)
    rows = conform(lines)
    return scd.detect_false_closes(scd.build_history(rows, used, spec), rows, used, spec)


def campaign_false_closes(spark: SparkSession, root: str) -> DataFrame:
    """Campaign versions closed by an incomplete archive and back unchanged in the next."""
    return false_closes_of(_lines(spark, root))


def repaired_campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Campaign history with false closes reopened."""
    return history_of(_lines(spark, root), "campaign", repair=True)


def aligned_creative_effective(spark: SparkSession, root: str) -> DataFrame:
    """Repaired creative history with effective times moved up to their campaign version's start."""
    lines = _lines(spark, root)
    return scd.align_effective_ts(history_of(lines, "creative", repair=True),
                                  history_of(lines, "campaign", repair=True))


def export_exceptions(df: DataFrame, folder: str, rows_per_file: int = EXCEPTION_ROWS_PER_FILE) -> DataFrame:
    """Write all rows as gzip pipe-delimited files with header; return them read back.

    No file holds more than ``rows_per_file`` rows, as people inspect them; rows are
    sorted by key across the files.
    """
    (df.orderBy(*df.columns).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).option("sep", "|").option("header", True)
     .option("compression", "gzip").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(folder))
    schema = ", ".join(f"{n} {t}" for n, t in df.dtypes)
    return (df.sparkSession.read.schema(schema).option("sep", "|").option("header", True)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))


def dimension_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Key and validity columns of false closes, exported as a gzip pipe-delimited file."""
    fc = false_closes_of(_lines(spark, root)).select("campaign_id", "effective_ts", "discontinue_ts")
    return export_exceptions(fc, new_work_dir(spark, "dimension-exceptions"))


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions with ``discontinue_ts`` as text and ``is_current``."""
    return (scd.current_rows(history)
            .withColumn("discontinue_ts", F.date_format("discontinue_ts", "yyyy-MM-dd HH:mm:ss"))
            .withColumn("is_current", F.lit(True)))


def current_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the repaired campaign history."""
    return current_versions(history_of(_lines(spark, root), "campaign", repair=True)).select(
        "campaign_id", "campaign_name", "insertion_order_cd", "status", "effective_ts",
        "discontinue_ts", "is_current")


def purge_closed_versions(spark: SparkSession, root: str, as_of: dt.date = dt.date(2029, 4, 1)) -> DataFrame:
    """Repaired campaign history without closed versions older than the retention."""
    return scd.purge_closed(history_of(_lines(spark, root), "campaign", repair=True), as_of, RETENTION_MONTHS)


def newest_rows(lines: DataFrame, member: str) -> DataFrame:
    """Rows of one member in the newest used archive: the open versions of its repaired history.

    (Every key of the newest archive has exactly one open version with these
    values, and no other key is open.)
    """
    used = st.used_snapshots(lines)
    newest = used.agg(F.max_by("snapshot_name", "snap_idx").alias("snapshot_name"))
    return st.parse_member(lines, member).join(newest, "snapshot_name", "left_semi")


def reseller_campaigns_of(lines: DataFrame, reseller: str = RESELLER) -> DataFrame:
    """Distinct current insertion orders x current campaigns of one reseller; a null order name is ''."""
    orders = newest_rows(lines, "InsertionOrder")
    camps = newest_rows(lines, "Campaign")
    mine = orders.filter(F.col("reseller_name") == reseller)
    return (mine.join(camps, "insertion_order_cd")
            .select("insertion_order_cd",
                    F.coalesce(F.col("insertion_order_name"), F.lit("")).alias("insertion_order_name"),
                    "campaign_id", "campaign_name").distinct())


def reseller_campaigns(spark: SparkSession, root: str, reseller: str = RESELLER) -> DataFrame:
    """Current insertion orders and campaigns of one reseller."""
    return reseller_campaigns_of(_lines(spark, root), reseller)


# ---------------------------------------------------------------------------
# The job

def ready_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Lines of the ready, non-duplicate archives and the findings of the checked archives."""
    landing = t.landing_files
    registered = delivery.register_snapshots(landing)
    ready = delivery.pair_markers(landing).filter(
        (F.col("bundle_kind") == "snapshot") & (F.col("status") == "ready"))
    names = registered.join(ready.select(F.col("bundle_name").alias("reference_file_name")),
                            "reference_file_name", "left_semi") \
        .select(F.col("reference_file_name").alias("snapshot_name"))
    lines = t.snapshot_lines.join(names, "snapshot_name", "left_semi")
    found = (member_check(lines).select("snapshot_name", F.concat_ws(":", "member_name", "finding")
                                        .alias("detail"))
             .unionByName(row_count_check(lines).select(
                 "snapshot_name", F.concat_ws(":", "member_name", F.lit("row_count_mismatch"),
                                              "counted_rows", "declared_rows").alias("detail"))))
    return lines, found


def load_one_dimension(name: str, checked: DataFrame, used: DataFrame, out_root: str,
                       as_of: dt.date, version: str) -> DataFrame:
    """Build, repair, export, purge and write one dimension; returns its summary row."""
    spec, conform = CONFORM[name]
    rows = cut_lineage(conform(checked))
    raw = scd.build_history(rows, used, spec)
    closes = scd.detect_false_closes(raw, rows, used, spec)
    export_exceptions(closes.select(*spec.keys, "effective_ts", "discontinue_ts"),
                      f"{out_root}/exceptions/{name}/{version}")
    repaired = scd.build_history(rows, used, spec, repair=True)
    if name == "creative":
        camp_spec, camp_conform = CONFORM["campaign"]
        repaired = scd.align_effective_ts(
            repaired, scd.build_history(camp_conform(checked), used, camp_spec, repair=True))
    kept = scd.purge_closed(repaired, as_of, RETENTION_MONTHS)
    stored = checked.sparkSession.read.parquet(write_version(kept, f"{out_root}/{name}", version))
    return stored.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("discontinue_ts") >= F.lit(scd.OPEN_TS).cast("timestamp")).alias("open_versions")) \
        .select(F.lit(name).alias("dimension"), "versions", "open_versions")


def run_dimension_load(t: Tables, out_root: str, as_of: dt.date, version: str) -> DataFrame:
    """Load every ready archive into the eight dimensions; returns one summary row per dimension.

    Archives with a member or row-count finding are left out (nothing of
    theirs is published). Histories are repaired before they are written, so
    the falsely closed state is never published; the false closes are
    exported for inspection. The checked lines and the archive list are
    materialised once; the eight dimensions are independent Spark jobs and are
    submitted concurrently.
    """
    lines, found = ready_lines(t)
    found = cut_lineage(found)
    found.write.mode("append").parquet(f"{out_root}/reference_findings")
    checked = cut_lineage(lines.join(found.select("snapshot_name"), "snapshot_name", "left_anti"))
    used = cut_lineage(st.used_snapshots(checked))
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(
            lambda name: cut_lineage(load_one_dimension(name, checked, used, out_root, as_of, version)),
            CONFORM))
    return reduce(DataFrame.unionByName, parts)


def load_dimensions(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 2, 12)) -> DataFrame:
    """Run the dimension load into a fresh folder; one summary row per dimension."""
    ensure_utc(spark)
    return run_dimension_load(Tables(spark, root), new_work_dir(spark, "dimension-load"), as_of,
                              "20260212000000")
