"""Transaction load: hourly feed deliveries into the daily impression and click fact.

Two layers live here:

* query functions ``name(spark, root)`` that read the landed tables under
  ``root`` and return one result of the load as a lazy DataFrame;
* :func:`run_transaction_load`, the daily job. It picks the next closed day
  (or takes a backfill day), stages the fact from that day's current
  deliveries, checks it, appends displaced rows to history, replaces the
  staged days in the fact (dynamic partition overwrite), appends the audit,
  reports reconciliation, marks the ledger and plans archiving.

Run parameters (the load date and run time) are arguments; the defaults are
those of the delivered period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.names import KV_FEED, STANDARD_FEED
from tarmac.operators import audit, delivery, dml, fact
from tarmac.plans.auction_index import AuctionIndex
from tarmac.session import cut_lineage, ensure_utc, new_work_dir
from tarmac.sources import landing as landing_src
from tarmac.sources.tables import Tables

UTC = dt.timezone.utc
# Defaults of the delivered period: the fact is loaded on LOAD_DT at RUN_TS,
# and the day-level checks look at DAY.
LOAD_DT = dt.date(2026, 2, 12)
RUN_TS = dt.datetime(2026, 2, 12, 13, 0, 0, tzinfo=UTC)
DAY = dt.date(2026, 2, 9)
PERIOD = (dt.date(2026, 2, 1), dt.date(2026, 2, 10))


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def _manifests(t: Tables, with_content: bool = False) -> DataFrame:
    return landing_src.manifests(t.landing_files, with_content=with_content)


# ---------------------------------------------------------------------------
# Delivery control queries

def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed object with folder, base name, extension and marker/empty flags."""
    return landing_src.landing_inventory(_tables(spark, root).landing_files)


def manifest_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Manifest names parsed into feed, member, day, hour and stamp; bad names flagged."""
    return landing_src.manifest_calendar(_tables(spark, root).landing_files)


def superseded_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed manifest with 'Y' when a later delivery of its feed, member and hour exists."""
    return delivery.flag_superseded(_manifests(_tables(spark, root))).select(
        "object_name", "feed", "member_id", "transaction_dt", "transaction_hour", "stamp_ts",
        "duplicate_manifest_ind")


def day_manifest_gate(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    """Current manifests per feed of one day per member, 'error' when a feed has none."""
    return delivery.day_manifest_gate(delivery.flag_superseded(_manifests(_tables(spark, root))), day)


def next_closed_day(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the second-newest pending day with its current-manifest count."""
    return delivery.next_closed_day(delivery.current_manifests(_manifests(_tables(spark, root))))


def missing_feed_hours(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    """Feed hours of ``day`` that never arrived, per member seen that day."""
    return delivery.missing_hours(_manifests(_tables(spark, root)), day)


def manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file listed in any manifest body."""
    mf = _manifests(_tables(spark, root), with_content=True)
    return landing_src.expand_manifests(
        mf.select(F.col("object_name").alias("manifest_name"), "feed", "member_id", "content"))


def listed_file_check(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    """The day's listed files, present or missing, with ok / warning / error severity."""
    t = _tables(spark, root)
    cur = delivery.current_manifests(_manifests(t, with_content=True)) \
        .filter(F.col("transaction_dt") == F.lit(day))
    listed = landing_src.expand_manifests(cur.select("member_id", "feed", "content"))
    return delivery.check_listed_files(listed, t.landing_files).select(
        "member_id", "feed", "file_path", "present", "severity")


def late_manifests(spark: SparkSession, root: str, run_date: dt.date = DAY) -> DataFrame:
    """Manifests that arrived on or after yesterday for a day before yesterday."""
    return delivery.late_arrivals(_manifests(_tables(spark, root)), run_date)


def replay_file_set(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 2, 4)) -> DataFrame:
    """The de-duplicated, existing file set of a day, for a reload or backfill."""
    t = _tables(spark, root)
    return delivery.replay_set(_manifests(t, with_content=True), t.landing_files, day)


def members_of(landing: DataFrame) -> DataFrame:
    """Ad-server members named by manifest names."""
    pat = r"^manifests/(standard_feed|auction_kv_labels_feed)-([0-9]+)-"
    return (landing.filter(F.col("object_name").rlike(pat))
            .select(F.regexp_extract("object_name", pat, 2).cast("bigint").alias("member_id"))
            .distinct())


def control_totals(spark: SparkSession, root: str, start: dt.date = PERIOD[0],
                   end: dt.date = PERIOD[1]) -> DataFrame:
    """Control totals per member and day from the ad server's daily reports."""
    t = _tables(spark, root)
    return audit.control_totals(t.landing_files, members_of(t.landing_files), start, end)


# ---------------------------------------------------------------------------
# Fact queries (all days, current deliveries)

def current_std_rows(t: Tables) -> DataFrame:
    """Standard-feed rows of the latest delivery of each member and hour."""
    return fact.current_feed_rows(t.std_feed, _manifests(t), STANDARD_FEED)


def current_kv_rows(t: Tables) -> DataFrame:
    """Label-feed rows of the latest delivery of each member and hour."""
    return fact.current_feed_rows(t.kv_feed, _manifests(t), KV_FEED)


def feed_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the declared-required columns of both feeds, over all rows."""
    t = _tables(spark, root)
    return fact.feed_null_violations(t.std_feed, t.kv_feed)


def auction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks of current standard-feed rows per auction and its ids."""
    return fact.auction_totals(current_std_rows(_tables(spark, root)))


def auction_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current key/value labels pivoted per auction and label day."""
    return fact.auction_labels(current_kv_rows(_tables(spark, root)))


def fact_of(t: Tables, load_dt: dt.date = LOAD_DT) -> DataFrame:
    """The daily fact over all current deliveries."""
    return fact.transaction_fact(fact.auction_totals(current_std_rows(t)),
                                 fact.auction_labels(current_kv_rows(t)), t.placements, load_dt)


def daily_transaction_fact(spark: SparkSession, root: str, load_dt: dt.date = LOAD_DT) -> DataFrame:
    """Flagship: daily impressions and clicks per campaign, creative, placement, host, agency, itinerary."""
    return fact_of(_tables(spark, root), load_dt)


def standardised_fact(spark: SparkSession, root: str, load_dt: dt.date = LOAD_DT) -> DataFrame:
    """The daily fact with upper-cased codes and city codes."""
    return fact.standardise_codes(fact_of(_tables(spark, root), load_dt))


def coded_fact_of(t: Tables, load_dt: dt.date = LOAD_DT) -> DataFrame:
    """The action-coded fact over all current deliveries."""
    return fact.map_action_codes(fact.standardise_codes(fact_of(t, load_dt)), t.page_action_map)


def action_coded_fact(spark: SparkSession, root: str, load_dt: dt.date = LOAD_DT) -> DataFrame:
    """The standardised fact with an action code from the page map."""
    return coded_fact_of(_tables(spark, root), load_dt)


def overlong_city_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct start/end city pairs of the fact where either is longer than three characters."""
    return fact.overlong_city_codes(fact_of(_tables(spark, root)))


def unknown_placements(spark: SparkSession, root: str) -> DataFrame:
    """Tag ids of the current standard feed that are not placements, with their impressions."""
    t = _tables(spark, root)
    return fact.unknown_placements(current_std_rows(t), t.placements)


def new_unmapped_pages(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    """Pages newly coded 'OTH' on ``day`` that earlier days did not already have as 'OTH'."""
    return fact.new_unmapped_pages(coded_fact_of(_tables(spark, root)), day)


def daily_fact_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and impressions per day of the coded fact."""
    return audit.daily_totals(coded_fact_of(_tables(spark, root)))


def duplicate_fact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Number of twelve-column key groups of the coded fact occurring more than once."""
    return audit.duplicate_groups(coded_fact_of(_tables(spark, root)))


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per day, all rows of duplicated twelve-column key groups of the coded fact."""
    return audit.duplicate_rows(coded_fact_of(_tables(spark, root)))


# ---------------------------------------------------------------------------
# The daily job

FACT_SCHEMA = ("transaction_dt date, campaign_id bigint, creative_id bigint, site_cd string, "
               "page_cd string, position_cd string, host_cd string, action_cd string, pcc string, "
               "segment_start_dt date, kv_ecy_start_city_value string, segment_start_city_cd string, "
               "kv_aac_end_city_value string, segment_end_city_cd string, impressions bigint, "
               "clicks bigint, load_dt date")
HISTORY_SCHEMA = FACT_SCHEMA.replace("load_dt date", "original_load_dt date") + ", load_ts timestamp"
LEDGER_SCHEMA = ("member_id bigint, transaction_dt date, processed_flag string, "
                 "historical_file_flag string, load_ts timestamp")


@dataclass
class Warehouse:
    """Folders of the tables the transaction load maintains."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/adserver_transaction"

    @property
    def history(self) -> str:
        return f"{self.root}/adserver_transaction_history"

    @property
    def audit(self) -> str:
        return f"{self.root}/transaction_audit_log"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ctl_transaction"

    @property
    def findings(self) -> str:
        return f"{self.root}/transaction_findings"

    @property
    def auctions(self) -> str:
        return f"{self.root}/auction_index"


@dataclass
class LoadResult:
    """What one run of the transaction load produced."""

    day: dt.date | None
    staged: DataFrame | None = None
    findings: DataFrame | None = None
    report: DataFrame | None = None
    archive: DataFrame | None = None
    published: bool = False
    notes: list[str] = field(default_factory=list)


def stage_days(t: Tables, days: list[dt.date],
               load_dt: dt.date) -> tuple[DataFrame, DataFrame, tuple[DataFrame, DataFrame]]:
    """Staged fact, listed-file check and (standard, label) feed rows of the current deliveries of ``days``."""
    mf = _manifests(t, with_content=True)
    files = delivery.replay_set(mf, t.landing_files, days)
    std = fact.rows_of_files(t.std_feed, files.filter(F.col("feed") == STANDARD_FEED))
    kv = fact.rows_of_files(t.kv_feed, files.filter(F.col("feed") == KV_FEED))
    staged = fact.coded_fact(std, kv, t.placements, t.page_action_map, load_dt)
    cur_day = delivery.current_manifests(mf).filter(F.col("transaction_dt").isin(*days))
    listed = delivery.check_listed_files(
        landing_src.expand_manifests(cur_day.select("member_id", "feed", "content")), t.landing_files)
    return staged, listed, (std, kv)


def whole_days(t: Tables, days: list[dt.date], load_dt: dt.date, index: AuctionIndex | None = None) -> DataFrame:
    """All fact rows of some event days, whichever current delivery brought them.

    The time range reaches the feed's scan. Nothing bounds how late labels come: the index
    names the files that hold them, and without one the whole label feed is read. Labels
    of other auctions find no event to join.
    """
    day = F.to_date(F.timestamp_seconds("date_time"))
    first, last = (int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
                   for d in (min(days), max(days)))
    std = current_std_rows(t).filter(F.col("date_time").between(first, last + 86399) & day.isin(*days))
    kv = index.label_files(std) if index else current_kv_rows(t)
    return fact.coded_fact(std, kv.select(t.kv_feed.columns), t.placements, t.page_action_map, load_dt)


def touched_days(index: AuctionIndex, staged: DataFrame, kv: DataFrame, published: DataFrame) -> list[dt.date]:
    """Event days that a load changes: those of its events, and published ones whose auctions got labels.

    The index is searched only for published days that the load's events do not touch already.
    """
    days, other = ({r[0] for r in rows.select("transaction_dt").distinct().collect()} for rows in (staged, published))
    other = sorted(other - days - {None})
    if other:
        days |= {r[0] for r in index.event_days(kv, other).collect()}
    return sorted(days)


def run_transaction_load(t: Tables, warehouse: Warehouse, day: dt.date | list[dt.date] | None = None,
                         load_dt: dt.date = LOAD_DT, run_ts: dt.datetime = RUN_TS,
                         archive_cutoff_days: int = 3, null_policy: str = "reject",
                         run_id: str | None = None) -> LoadResult:
    """Load one day (the next closed day, or ``day`` for a backfill) into the fact.

    ``day`` may also be a list of days, loaded together in one pass (used by
    the incremental stream to catch up on several closed days at once).

    Steps, each safe to repeat: stage from current deliveries, check (nulls in
    required columns and fully missing feeds are errors and stop the run before
    anything is published; with ``null_policy="report"`` required-column nulls
    are logged as findings and the load goes on; unknown placements, overlong
    cities and new unmapped pages are warnings), rebuild every event day that the
    load touches from all current deliveries, append its published rows to history,
    replace it in the fact, append the audit, report
    reconciliation, mark the ledger (written as a new version), and plan
    archiving. Logs are keyed by run (``run_id``, by default the run time), so a retried
    run rewrites its own rows, but keeps the history it has written: the target may
    already hold the new rows.
    """
    spark = t.spark
    landing = t.landing_files
    ledger = dml.read_current_version(spark, warehouse.ledger, LEDGER_SCHEMA)
    if day is None:
        processed = ledger.filter(F.col("processed_flag") == "Y")
        pick = delivery.next_closed_day(delivery.current_manifests(_manifests(t)), processed) \
            .agg(F.min("transaction_dt").alias("d")).first()
        if pick is None or pick.d is None:
            return LoadResult(day=None, notes=["no closed day is pending"])
        day = pick.d
    days = sorted(day) if isinstance(day, (list, tuple)) else [day]
    day = days[-1]

    staged, listed, (std, kv) = stage_days(t, days, load_dt)
    staged = cut_lineage(staged)
    if null_policy not in ("reject", "report"):
        raise ValueError(f"unknown null policy {null_policy!r}")
    flagged = delivery.flag_superseded(_manifests(t))
    overlong = (fact.overlong_city_codes(staged)
                .select(F.explode(F.array("kv_ecy_start_city_value", "kv_aac_end_city_value")).alias("city"))
                .where(F.length("city") > 3).distinct())
    fs = [
        *(audit.findings(delivery.day_manifest_gate(flagged, d).filter(F.col("status") == "error"),
                         "day_manifest_gate", "error", F.col("member_id"), F.lit(None)) for d in days),
        audit.findings(fact.feed_null_violations(std, kv), "feed_null_violations",
                       "error" if null_policy == "reject" else "warning",
                       F.concat_ws(".", "table_name", "column_name"), F.col("null_count")),
        audit.findings(listed.filter(F.col("severity") != "ok"), "listed_file_check",
                       F.col("severity"), F.col("file_path"), F.lit(None)),
        audit.findings(fact.unknown_placements(std, t.placements), "unknown_placements", "warning",
                       F.col("tag_id"), F.col("impressions")),
        audit.findings(overlong, "overlong_city_codes", "warning", F.col("city"), F.lit(None)),
    ]
    target = dml.read_or_empty(spark, warehouse.fact, FACT_SCHEMA)
    earlier = target.filter(F.col("transaction_dt") < F.lit(days[0]))  # a repeated load finds the same
    fs.append(audit.findings(fact.new_unmapped_pages(staged, None, published=earlier),
                             "new_unmapped_pages", "warning", F.col("page_cd"), F.lit(None)))
    found = fs[0]
    for f in fs[1:]:
        found = found.unionByName(f)
    found = cut_lineage(found.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
                        .withColumn("transaction_dt", F.lit(day)))
    batch = run_id or run_ts.strftime("run-%Y%m%d%H%M%S")
    dml.write_batch(found, warehouse.findings, batch)
    result = LoadResult(day=day, staged=staged, findings=found)
    if found.filter(F.col("severity") == "error").limit(1).count():
        result.notes.append("errors found; nothing published")
        return result

    # Late rows of an earlier day must not stand for the whole of it.
    index = AuctionIndex(t, warehouse.auctions).update()
    whole = cut_lineage(whole_days(t, touched_days(index, staged, kv, target), load_dt, index))
    # History first, then the target. A rerun keeps the history of its first try.
    if not dml.has_batch(spark, warehouse.history, batch):
        dml.write_batch(dml.displaced_rows(target, whole, run_ts), warehouse.history, batch)
    dml.write_fact_days(whole, warehouse.fact)

    history = dml.read_or_empty(spark, warehouse.history, HISTORY_SCHEMA)
    after = spark.read.schema(FACT_SCHEMA).parquet(warehouse.fact)
    days_range = whole.agg(F.min("transaction_dt").alias("a"), F.max("transaction_dt").alias("b")).first()
    control = audit.control_totals(landing, members_of(landing), days_range.a, days_range.b)
    audit_rows = audit.load_audit(control, whole, after, dml.removed_row_counts(history, whole), run_ts)
    dml.write_batch(cut_lineage(audit_rows), warehouse.audit, batch)
    all_audit = spark.read.schema(audit.AUDIT_SCHEMA).parquet(warehouse.audit)
    result.report = cut_lineage(audit.reconciliation_report(all_audit, day))

    loaded = members_of(landing).withColumn("transaction_dt", F.explode(F.array(*[F.lit(d) for d in days])))
    cur = delivery.current_manifests(_manifests(t))
    classified = delivery.classify_days(cur, ledger.filter(F.col("processed_flag") == "Y"))
    new_rows = (classified.join(ledger.select("member_id", "transaction_dt"),
                                ["member_id", "transaction_dt"], "left_anti")
                .select("member_id", "transaction_dt", F.lit("N").alias("processed_flag"),
                        "historical_file_flag", F.lit(None).cast("timestamp").alias("load_ts")))
    marked = delivery.mark_processed(ledger.unionByName(new_rows), loaded,
                                     ["member_id", "transaction_dt"], run_ts)
    dml.write_version(marked, warehouse.ledger, run_ts.strftime("%Y%m%d%H%M%S"))

    processed_days = marked.filter(F.col("processed_flag") == "Y")
    result.archive = delivery.archive_plan(
        delivery.flag_superseded(_manifests(t, with_content=True)), landing, processed_days,
        dt.date.fromordinal(day.toordinal() - archive_cutoff_days))
    result.published = True
    return result


def _job_staged_rows(spark: SparkSession, root: str, day: dt.date | None, null_policy: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    t = _tables(spark, root)
    warehouse = warehouse or Warehouse(new_work_dir(spark, "transaction-load"))
    result = run_transaction_load(t, warehouse, day=day, null_policy=null_policy)
    if result.staged is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return result.staged


def load_transactions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily job, by default on an empty warehouse: the staged rows of the next closed day.

    The feeds hold nulls in required columns every day; this run reports them and publishes.
    """
    return _job_staged_rows(spark, root, None, "report", warehouse)


def event_day_reload(spark: SparkSession, root: str, days: tuple[dt.date, ...] = tuple(
        dt.date(2026, 2, d) for d in (6, 7, 8, 9))) -> DataFrame:
    """The published fact after loading days one after another; every touched day stays whole."""
    t, warehouse = _tables(spark, root), Warehouse(new_work_dir(spark, "event-days"))
    for day in days:
        run_transaction_load(t, warehouse, day=day, null_policy="report", run_id=f"day-{day}")
    return dml.read_or_empty(spark, warehouse.fact, FACT_SCHEMA).select(*fact.FACT_COLUMNS)


def load_findings(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 2, 9)) -> DataFrame:
    """What the load of one day found: the check, how serious it is, and what it concerns.

    The days before it are published first, as some checks compare the day with them.
    """
    t, warehouse = _tables(spark, root), Warehouse(new_work_dir(spark, "findings"))
    earlier = [PERIOD[0] + dt.timedelta(days=k) for k in range((day - PERIOD[0]).days)]
    dml.write_fact_days(whole_days(t, earlier, LOAD_DT), warehouse.fact)
    found = run_transaction_load(t, warehouse, day=day, null_policy="report").findings
    return found.select("check", "severity", "subject", "detail")


def backfill_transaction_day(spark: SparkSession, root: str,
                             day: dt.date = dt.date(2026, 2, 4)) -> DataFrame:
    """Backfill of an explicit day from all its deliveries: the staged rows. Nulls in required columns reject it."""
    return _job_staged_rows(spark, root, day, "reject")
