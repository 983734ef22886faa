"""Reseller extract: one reseller's daily impressions per campaign and agency, as a partner file.

The job runs two days after the data day. It is gated on the transaction
audit showing rows loaded for the day, warns when the agency master is
stale, refuses an empty extract, writes ``PCC_IMPRESSIONS_yyyyMMdd-HHmm``
(run time in US Central time) and appends an audit row, purging audit rows
past their retention.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import audit, extracts, optin
from tarmac.operators.dml import purge_expired, read_current_version, read_or_empty, write_version
from tarmac.plans import dimensions, transactions
from tarmac.session import cut_lineage, ensure_utc, new_work_dir
from tarmac.sources.tables import Tables

UTC = dt.timezone.utc
RESELLER = "GLOBETRAX"
RUN_TS = dt.datetime(2026, 2, 11, 9, 0, 0, tzinfo=UTC)
DATA_LAG_DAYS = 2
AUDIT_RETENTION_DAYS = 90
FRESHNESS_DAYS = 3
EXTRACT_AUDIT_SCHEMA = ("reseller_name string, file_name string, run_ts timestamp, row_count bigint, "
                        "impressions bigint, freshness string")


def data_day(run_ts: dt.datetime = RUN_TS) -> dt.date:
    """The day an extract covers: two days before the run date."""
    return run_ts.date() - dt.timedelta(days=DATA_LAG_DAYS)


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def day_fact_of(t: Tables, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The data day of the coded fact, from that day's feed rows and their labels."""
    return transactions.whole_days(t, [data_day(run_ts)], transactions.LOAD_DT)


def impressions_of(t: Tables, reseller: str = RESELLER, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Reseller impressions of the data day from the coded fact."""
    camps = dimensions.reseller_campaigns_of(t.snapshot_lines, reseller)
    return extracts.reseller_impressions(day_fact_of(t, run_ts), camps, data_day(run_ts))


def extract_rows_of(t: Tables, reseller: str = RESELLER, run_ts: dt.datetime = RUN_TS,
                    published: DataFrame | None = None) -> DataFrame:
    """Reseller extract rows enriched with order, campaign and agency master data.

    Counts come from the ``published`` fact, or from the landed feeds where there is none.
    """
    camps = dimensions.reseller_campaigns_of(t.snapshot_lines, reseller)
    fact = day_fact_of(t, run_ts) if published is None else published
    counts = extracts.reseller_impressions(fact, camps, data_day(run_ts))
    return extracts.enrich_extract(counts, camps, optin.latest_agencies(t.agencies))


def reseller_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks of the reseller's campaigns per campaign and agency."""
    return impressions_of(_t(spark, root))


def reseller_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """The reseller extract rows."""
    return extract_rows_of(_t(spark, root))


def agency_master_freshness(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 2, 12),
                            days: int = FRESHNESS_DAYS) -> DataFrame:
    """'OK' when the agency master has a load newer than ``days`` before ``as_of``, else 'WARNING'."""
    return audit.check_freshness(_t(spark, root).agencies, "record_load_ts", days, as_of)


def reseller_extract_file(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The extract written as a pipe-delimited file and read back, with its file name."""
    rows = extract_rows_of(_t(spark, root), run_ts=run_ts)
    name = extracts.extract_file_name(run_ts)
    folder = f"{new_work_dir(spark, 'reseller-extract')}/{name}"
    return extracts.export_delimited(rows, folder).withColumn("file_name", F.lit(name))


def extract_audit_row(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The audit row recorded for the extract."""
    rows = extract_rows_of(_t(spark, root), run_ts=run_ts)
    return extracts.extract_audit(rows, RESELLER, extracts.extract_file_name(run_ts), run_ts)


def extract_gate(transaction_audit: DataFrame, extract: DataFrame, day: dt.date) -> DataFrame:
    """Checks that must pass before the extract ships: rows loaded for the day, and extract rows."""
    latest = transaction_audit.filter(F.col("transaction_dt") == F.lit(day)).groupBy("transaction_dt").agg(
        F.max_by("target_rows_loaded_count", "load_ts").alias("n"))
    loaded = latest.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("row_count")).select(
        F.lit("audit_loaded").alias("check"), "row_count", (F.col("row_count") > 0).alias("passed"))
    return loaded.unionByName(audit.check_not_empty(extract, "extract_rows"))


class ExtractBlocked(RuntimeError):
    """A blocking gate of the extract failed."""


def run_reseller_extract(t: Tables, warehouse: transactions.Warehouse, out_root: str,
                         reseller: str = RESELLER, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Gate, write and audit one reseller extract; returns the rows written (read back).

    Reads the data day's partition of the published fact. The audit log keeps one row
    per extract and loses those past their retention.
    """
    spark = t.spark
    day = data_day(run_ts)
    transaction_audit = read_or_empty(spark, warehouse.audit, audit.AUDIT_SCHEMA)
    published = read_or_empty(spark, warehouse.fact, transactions.FACT_SCHEMA)
    rows = cut_lineage(extract_rows_of(t, reseller, run_ts, published))
    gates = extract_gate(transaction_audit, rows, day).collect()
    failed = [g.check for g in gates if not g.passed]
    if failed:
        raise ExtractBlocked(f"extract for {day} blocked by {failed}")
    fresh = audit.check_freshness(t.agencies, "record_load_ts", FRESHNESS_DAYS, run_ts.date()).first()
    name = extracts.extract_file_name(run_ts)
    written = extracts.export_delimited(rows, f"{out_root}/extracts/{name}")
    path = f"{out_root}/extract_audit"
    earlier = read_current_version(spark, path, EXTRACT_AUDIT_SCHEMA).filter(
        (F.col("reseller_name") != reseller) | (F.col("file_name") != name))
    kept = purge_expired(earlier, "run_ts", run_ts.date(), days=AUDIT_RETENTION_DAYS)
    row = extracts.extract_audit(written, reseller, name, run_ts).withColumn("freshness", F.lit(fresh.status))
    write_version(kept.unionByName(row), path, name)
    return written


def extract_reseller_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Daily job: load the data day (its audit feeds the gate), then the gated reseller extract.

    The landed feeds carry nulls in required columns; this run logs them as
    findings instead of rejecting the day, so the extract's gates see a loaded day.
    """
    t = _t(spark, root)
    work = new_work_dir(spark, "reseller-job")
    wh = transactions.Warehouse(f"{work}/warehouse")
    transactions.run_transaction_load(t, wh, day=data_day(RUN_TS), null_policy="report")
    written = run_reseller_extract(t, wh, work)
    return written.select("transaction_dt", "campaign_id", "pcc", "insertion_order_cd", "campaign_name",
                          "agency_name", "impressions", "clicks")
