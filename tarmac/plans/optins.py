"""Opt-in load and refresh: rule files into agency x vendor state and its extract.

Query functions ``name(spark, root)`` expose each step over all landed member
lines. :func:`run_optin_load` is the daily job (ready bundles that are not yet
applied, with ledger, error log, rule log, state and a gated extract) and
:func:`run_optin_refresh` re-applies the rules when the agency master changes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delivery, optin
from tarmac.operators.dml import purge_expired, read_current_version, read_or_empty, write_batch, write_version
from tarmac.session import cut_lineage, ensure_utc, new_work_dir
from tarmac.sources.optin_text import MEMBER, explode_zip, numbered_rows
from tarmac.sources.tables import Tables

OLD_MASTER_DAY = dt.date(2026, 2, 3)
NEW_MASTER_DAY = dt.date(2026, 2, 9)
UTC = dt.timezone.utc
RUN_TS = dt.datetime(2026, 2, 12, 12, 30, 0, tzinfo=UTC)
REFRESH_LOG_DAYS = 90


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def _applied(spark, root) -> dict[str, DataFrame]:
    t = _t(spark, root)
    return optin.applied_rules(t.optin_lines, optin.latest_agencies(t.agencies))


def register_optin_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows for landed opt-in bundles and their members."""
    t = _t(spark, root)
    return delivery.register_bundles(t.landing_files, t.optin_lines)


def next_pending_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The ready opt-in bundle with the smallest name."""
    return delivery.next_pending_bundle(_t(spark, root).landing_files)


def classify_optin_files(spark: SparkSession, root: str) -> DataFrame:
    """Member files classified by name, with submitting agency and list type."""
    return optin.classify_files(_t(spark, root).optin_lines)


def numbered_rule_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every member, numbered and split into fields."""
    return numbered_rows(_t(spark, root).optin_lines).drop(*MEMBER)


def optin_header_errors(spark: SparkSession, root: str) -> DataFrame:
    """Members with an empty file, a bad header or no data rows."""
    return optin.validate(_t(spark, root).optin_lines)["headers"]


def optin_row_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every field error of every data row of members with a valid header."""
    v = optin.validate(_t(spark, root).optin_lines)
    return v["row_errors"]


def quarantined_optin_files(spark: SparkSession, root: str) -> DataFrame:
    """Per member its error count and whether it is accepted or rejected."""
    return optin.validate(_t(spark, root).optin_lines)["file_status"]


def optin_master_errors(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows failing a check against the agency master or vendor types."""
    return _applied(spark, root)["master_errors"]


def optin_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """File ids of accepted members in bundle and member order."""
    return _applied(spark, root)["file_ids"]


def applied_optin_rules(spark: SparkSession, root: str) -> DataFrame:
    """Valid rules expanded to one applied rule per agency in scope."""
    return _applied(spark, root)["applied"]


def optin_state(spark: SparkSession, root: str) -> DataFrame:
    """Current opt-in state: the last applied action per agency, vendor type and vendor."""
    return optin.last_action(_applied(spark, root)["applied"])


def vendor_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Agencies opted into more than 200 vendors."""
    return optin.vendor_breaches(optin.last_action(_applied(spark, root)["applied"]))


def optin_extract(spark: SparkSession, root: str) -> DataFrame:
    """The published extract of the current state."""
    return optin.optin_extract(optin.last_action(_applied(spark, root)["applied"]))


def latest_agency_rows(spark: SparkSession, root: str) -> DataFrame:
    """Agency master rows at the latest load per agency code."""
    return optin.latest_agencies(_t(spark, root).agencies)


def master_of_day(agencies: DataFrame, day: dt.date) -> DataFrame:
    """The full agency load of one day, exact repeats collapsed."""
    return agencies.filter(F.to_date("record_load_ts") == F.lit(day)).distinct()


def _delta(spark, root, old_day=OLD_MASTER_DAY, new_day=NEW_MASTER_DAY):
    t = _t(spark, root)
    v = optin.validate(t.optin_lines)
    old = optin.applied_rules(t.optin_lines, master_of_day(t.agencies, old_day), validated=v)["applied"]
    new = optin.applied_rules(t.optin_lines, master_of_day(t.agencies, new_day), validated=v)["applied"]
    return old, new, optin.membership_delta(old, new)


def membership_delta(spark: SparkSession, root: str) -> DataFrame:
    """Applied rules gained ('A') and lost ('D') when the agency master changes between two loads."""
    return _delta(spark, root)[2]


def apply_membership_delta(spark: SparkSession, root: str) -> DataFrame:
    """Applied rules of the old master with the membership delta applied."""
    old, _, delta = _delta(spark, root)
    return optin.apply_membership_delta(old, delta)


# ---------------------------------------------------------------------------
# Jobs

APPLIED_SCHEMA = ("file_id bigint, line_id bigint, pcc string, vendor_type_cd string, "
                  "vendor_cd string, action_cd string")
# Stored rules name their file, as ids in name order would change whenever a bundle lands late.
STORED_RULES_SCHEMA = APPLIED_SCHEMA.replace("file_id bigint", "file_name string")
STATE_SCHEMA = ("pcc string, vendor_type_cd string, vendor_cd string, action_cd string, "
                "file_name string, line_id bigint")
LEDGER_SCHEMA = ("file_name string, outer_file_flag string, processed_flag string, customer_id int, "
                 "member_count bigint, batch string")
ERROR_SCHEMA = ("file_name string, line_id bigint, field_no int, error string, error_txt string, "
                "load_ts timestamp, batch string")
RECEIPT_COUNTS = ["file_count", "rejected_count", "rule_count", "failed_count", "applied_count"]
RECEIPT_SCHEMA = f"bundle_name string, {', '.join(f'{c} bigint' for c in RECEIPT_COUNTS)}, batch string"
DELTA_SCHEMA = STORED_RULES_SCHEMA + ", delta_type string, run_dt date"
COUNT_SCHEMA = "run_dt date, added_count bigint, deleted_count bigint, delta_count bigint"


def processed_bundles(spark: SparkSession, out_root: str) -> DataFrame:
    """Names of the bundles that earlier loads have applied."""
    ledger = read_or_empty(spark, f"{out_root}/bundle_ledger", LEDGER_SCHEMA)
    return ledger.filter(F.col("outer_file_flag") == "Y").select(F.col("file_name").alias("bundle_name"))


def pending_bundles(t: Tables, out_root: str) -> DataFrame:
    """Names of landed bundles whose '.done' marker has landed too and that no load has applied."""
    return (delivery.pair_markers(t.landing_files)
            .filter((F.col("bundle_kind") == "optin") & (F.col("status") == "ready"))
            .select("bundle_name").join(processed_bundles(t.spark, out_root), "bundle_name", "left_anti"))


def current_extract(spark: SparkSession, out_root: str) -> DataFrame:
    """The extract of the stored state."""
    return optin.optin_extract(read_current_version(spark, f"{out_root}/state", STATE_SCHEMA))


def _stored_rules(result: dict[str, DataFrame], agencies: DataFrame) -> DataFrame:
    """Applied rules under the name of their file."""
    passed = result["checked"].filter(F.size("failed") == 0)
    return optin.expand_scopes(passed, agencies, "file_name")


def _receipts(result: dict[str, DataFrame], applied: DataFrame) -> DataFrame:
    """Per bundle: its files, those rejected, the rules of the others, those that failed, and the applied rules."""
    bundle = F.substring_index("file_name", "/", 1).alias("bundle_name")
    files = result["file_status"].groupBy(bundle).agg(
        F.count("*").alias("file_count"), F.count_if(F.col("status") == "rejected").alias("rejected_count"))
    rules = result["checked"].groupBy("bundle_name").agg(
        F.count("*").alias("rule_count"), F.count_if(F.size("failed") > 0).alias("failed_count"))
    expanded = applied.groupBy(bundle).agg(F.count("*").alias("applied_count"))
    return (files.join(rules, "bundle_name", "left").join(expanded, "bundle_name", "left")
            .na.fill(0, RECEIPT_COUNTS).select("bundle_name", *RECEIPT_COUNTS))


def publish_rules(applied: DataFrame, out_root: str, run: str) -> DataFrame:
    """Store all applied rules and their state; write the extract unless an agency is over the vendor limit.

    The rules come last: a run that stops before them finds its work still to do when it
    is repeated. Returns the extract rows.
    """
    spark, applied = applied.sparkSession, cut_lineage(applied)
    write_version(optin.last_action(applied, "file_name"), f"{out_root}/state", run)
    state = read_current_version(spark, f"{out_root}/state", STATE_SCHEMA)
    extract = optin.optin_extract(state)
    if optin.vendor_breaches(state).isEmpty():
        extract.write.option("header", True).csv(f"{out_root}/extract/{run}")
    write_version(applied, f"{out_root}/applied_rules", run)
    return extract


def run_optin_load(t: Tables, out_root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Apply every ready bundle that no earlier load has applied; returns the extract of the new state.

    The last action on a vendor is decided by bundle name, member name and line, so
    bundles may land in any order and in any number of runs. The ledger is written last.
    A run that stops before it is repeated as a whole: its bundles' applied rules are
    replaced, and its logs count only from the moment that the ledger names their batch.
    """
    spark, batch = t.spark, f"{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    pending = cut_lineage(pending_bundles(t, out_root))
    if pending.isEmpty():
        return current_extract(spark, out_root)
    lines = t.optin_lines.join(pending, "bundle_name", "left_semi")
    agencies = cut_lineage(optin.latest_agencies(t.agencies))
    result = optin.applied_rules(lines, agencies)
    checked = result["checked"] = cut_lineage(result["checked"])
    result["master_errors"] = optin.master_errors(checked)
    write_batch(optin.error_log(result).withColumn("load_ts", F.lit(run_ts).cast("timestamp")),
                f"{out_root}/optin_errors", batch)
    rules = checked.filter(F.size("failed") == 0).drop("failed", *MEMBER)
    write_batch(rules, f"{out_root}/rules", batch)

    extract, stored = current_extract(spark, out_root), _stored_rules(result, agencies)
    write_batch(_receipts(result, stored), f"{out_root}/bundle_receipts", batch)
    if not rules.isEmpty():
        bundle = F.substring_index("file_name", "/", 1)
        earlier = read_current_version(spark, f"{out_root}/applied_rules", STORED_RULES_SCHEMA) \
            .withColumn("bundle_name", bundle).join(pending, "bundle_name", "left_anti").drop("bundle_name")
        extract = publish_rules(earlier.unionByName(stored), out_root, batch)
    ledger = delivery.register_bundles(t.landing_files, lines)
    write_batch(ledger.withColumn("bundle_name", F.substring_index("file_name", "/", 1))
                .join(pending, "bundle_name", "left_semi").drop("bundle_name")
                .withColumn("processed_flag", F.when(F.col("outer_file_flag") == "Y", F.lit("Y"))
                            .otherwise(F.col("processed_flag"))), f"{out_root}/bundle_ledger", batch)
    return extract


def load_archives(t: Tables, archives: DataFrame, out_root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load the ready bundles from their zip files ``(path, content)``; returns the receipts of all ready bundles.

    Only files of bundles that no load has applied are opened. A bundle whose file is
    missing, unreadable or without members stays pending, and its receipt counts nothing
    until a later run finds a good file.
    """
    name = F.substring_index("path", "/", -1)
    wanted = archives.withColumn("bundle_name", name).join(pending_bundles(t, out_root), "bundle_name", "left_semi")
    lines = cut_lineage(explode_zip(wanted))
    landed = F.regexp_replace(F.substring_index("object_name", "/", -1), r"\.done$", "")
    opened = t.landing_files.withColumn("bundle_name", landed).join(lines, "bundle_name", "left_semi").drop("bundle_name")
    run_optin_load(t.with_table("optin_lines", lines).with_table("landing_files", opened), out_root, run_ts)
    return bundle_receipts(t, out_root)


def bundle_receipts(t: Tables, out_root: str) -> DataFrame:
    """What the load of each ready bundle counted: files, rejected files, rules, failed rules and applied rules."""
    ready = delivery.pair_markers(t.landing_files).where("bundle_kind = 'optin' and status = 'ready'")
    bundles = (delivery.register_bundles(t.landing_files, t.spark.createDataFrame([], "bundle_name string, member_name string"))
               .select(F.col("file_name").alias("bundle_name"), "customer_id").distinct()
               .join(ready, "bundle_name", "left_semi"))
    finished = read_or_empty(t.spark, f"{out_root}/bundle_ledger", LEDGER_SCHEMA).select("batch").distinct()
    counted = read_or_empty(t.spark, f"{out_root}/bundle_receipts", RECEIPT_SCHEMA).join(finished, "batch", "left_semi")
    return (bundles.join(counted, "bundle_name", "left").na.fill(0, RECEIPT_COUNTS)
            .select("bundle_name", "customer_id", *RECEIPT_COUNTS))


def logged_errors(spark: SparkSession, out_root: str) -> DataFrame:
    """The errors of all finished loads."""
    finished = read_or_empty(spark, f"{out_root}/bundle_ledger", LEDGER_SCHEMA).select("batch").distinct()
    return read_or_empty(spark, f"{out_root}/optin_errors", ERROR_SCHEMA).join(finished, "batch", "left_semi")


def load_optins(spark: SparkSession, root: str) -> DataFrame:
    """Daily opt-in load of all ready bundles into a fresh folder; the extract rows."""
    return run_optin_load(_t(spark, root), new_work_dir(spark, "optin-load"))


def optin_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Every error that a load of all ready bundles logs, with a text that the customer can act on."""
    folder = new_work_dir(spark, "optin-errors")
    run_optin_load(_t(spark, root), folder)
    return logged_errors(spark, folder).select("file_name", "line_id", "field_no", "error", "error_txt")


def _extend_log(rows: DataFrame, path: str, schema: str, run_dt: dt.date) -> None:
    """Add a run's rows to a log; a repeated run replaces its rows, and expired rows go."""
    kept = read_current_version(rows.sparkSession, path, schema).filter(F.col("run_dt") != F.lit(run_dt))
    purged = purge_expired(kept, "run_dt", run_dt, days=REFRESH_LOG_DAYS)
    write_version(purged.unionByName(rows.withColumn("run_dt", F.lit(run_dt))), path, f"{run_dt:%Y%m%d}")


def purge_refresh_log(spark: SparkSession, out_root: str, as_of: dt.date) -> None:
    """Delete refresh runs more than 90 days older than ``as_of`` from the stored logs."""
    for name, schema in (("refresh_log", DELTA_SCHEMA), ("refresh_counts", COUNT_SCHEMA)):
        log = read_current_version(spark, f"{out_root}/{name}", schema)
        write_version(purge_expired(log, "run_dt", as_of, days=REFRESH_LOG_DAYS), f"{out_root}/{name}", f"{as_of:%Y%m%d}")


def run_optin_refresh(t: Tables, out_root: str, master: DataFrame, run_dt: dt.date,
                      validated: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply the stored rules anew under a changed agency master; returns the extract of the new state.

    Rules are those of all loaded bundles, or of ``validated`` lines. The delta and its
    counts are logged. An empty delta leaves rules, state and extract untouched.
    """
    spark = t.spark
    if validated is None:
        validated = optin.validate(t.optin_lines.join(processed_bundles(spark, out_root), "bundle_name", "left_semi"))
    old = read_current_version(spark, f"{out_root}/applied_rules", STORED_RULES_SCHEMA)
    new = _stored_rules(optin.applied_rules(t.optin_lines, master, validated=validated), master)
    delta = cut_lineage(optin.membership_delta(old, new))
    _extend_log(delta, f"{out_root}/refresh_log", DELTA_SCHEMA, run_dt)
    _extend_log(delta.agg(F.count_if(F.col("delta_type") == "A").alias("added_count"),
                          F.count_if(F.col("delta_type") == "D").alias("deleted_count"),
                          F.count("*").alias("delta_count")), f"{out_root}/refresh_counts", COUNT_SCHEMA, run_dt)
    if delta.isEmpty():
        return current_extract(spark, out_root)
    return publish_rules(optin.apply_membership_delta(old, delta), out_root, f"refresh-{run_dt:%Y%m%d}-{uuid.uuid4().hex[:8]}")


def refresh_optins(spark: SparkSession, root: str) -> DataFrame:
    """Refresh after the agency master change between the two loads; the extract rows."""
    t, folder = _t(spark, root), new_work_dir(spark, "optin-refresh")
    validated = optin.validate(t.optin_lines)
    old = master_of_day(t.agencies, OLD_MASTER_DAY)
    publish_rules(_stored_rules(optin.applied_rules(t.optin_lines, old, validated=validated), old), folder, "start")
    return run_optin_refresh(t, folder, master_of_day(t.agencies, NEW_MASTER_DAY), NEW_MASTER_DAY, validated)


def refresh_delta_count(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 4, 20)) -> DataFrame:
    """Rules that each refresh added and deleted, one refresh for each load of the agency master.

    The first refresh starts from nothing. Runs that have expired by ``as_of`` are gone.
    """
    t, folder = _t(spark, root), new_work_dir(spark, "refresh-counts")
    validated = optin.validate(t.optin_lines)
    days = t.agencies.select(F.to_date("record_load_ts").alias("day")).where("day is not null").distinct()
    for day in sorted(r.day for r in days.collect()):
        run_optin_refresh(t, folder, master_of_day(t.agencies, day), day, validated)
    purge_refresh_log(spark, folder, as_of)
    return read_current_version(spark, f"{folder}/refresh_counts", COUNT_SCHEMA)
