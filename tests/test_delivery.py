"""Delivery control on small hand-built listings (made up for the tests) and on the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import delivery
from tarmac.plans import transactions as tx
from tarmac.sources import landing as landing_src
from tests.helpers import duck_connection

SCHEMA = "object_name string, size_bytes bigint, updated_ts timestamp, content string"
TS = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def listing(spark, names, content=None, size=10):
    return spark.createDataFrame([(n, size, TS, content) for n in names], SCHEMA)


def man(feed, hour, stamp, member="9100"):
    return f"manifests/{feed}-{member}-{hour}-{stamp}.json"


def test_later_stamp_supersedes_and_feeds_do_not_collide(spark):
    names = [man("standard_feed", "2026020105", "20260201060000"),
             man("standard_feed", "2026020105", "20260201070000"),
             man("auction_kv_labels_feed", "2026020105", "20260201050000")]
    flagged = delivery.flag_superseded(landing_src.manifests(listing(spark, names)))
    got = {r.object_name: r.duplicate_manifest_ind for r in flagged.collect()}
    assert got == {names[0]: "Y", names[1]: "N", names[2]: "N"}


def test_calendar_flags_bad_names_and_invalid_hours(spark):
    names = [man("standard_feed", "2026020124", "20260201060000"),  # hour 24 is not a time
             "manifests/standard_feed-9100-2026020206.json", "manifests/_SUCCESS_9100",
             man("standard_feed", "2026020123", "20260201235959")]
    cal = {r.object_name: r for r in landing_src.manifest_calendar(listing(spark, names)).collect()}
    assert [cal[n].parsed for n in names] == [False, False, False, True]
    good = cal[names[3]]
    assert (good.feed, good.member_id, good.transaction_hour) == ("standard_feed", 9100, 23)
    assert good.transaction_dt == dt.date(2026, 2, 1)
    assert cal[names[0]].feed is None


def test_next_closed_day_is_second_newest(spark):
    names = [man("standard_feed", f"202602{d:02d}05", f"202602{d:02d}060000") for d in (1, 2, 3)]
    cur = delivery.current_manifests(landing_src.manifests(listing(spark, names)))
    rows = delivery.next_closed_day(cur).collect()
    assert [(r.transaction_dt, r.manifest_count) for r in rows] == [(dt.date(2026, 2, 2), 1)]
    one = delivery.current_manifests(landing_src.manifests(listing(spark, names[:1])))
    assert delivery.next_closed_day(one).count() == 0


def test_classify_days_count_first_then_ledger(spark):
    def day_names(day, n):
        out = []
        for i in range(n):
            feed = "standard_feed" if i < 24 else "auction_kv_labels_feed"
            out.append(man(feed, f"202602{day:02d}{i % 24:02d}", f"202602{day:02d}235900"))
        return out
    names = day_names(1, 48) + day_names(2, 47) + day_names(3, 47)
    cur = delivery.current_manifests(landing_src.manifests(listing(spark, names)))
    ledger = spark.createDataFrame([(9100, dt.date(2026, 2, 1)), (9100, dt.date(2026, 2, 2))],
                                   "member_id bigint, transaction_dt date")
    got = {r.transaction_dt.day: (r.load_type, r.historical_file_flag)
           for r in delivery.classify_days(cur, ledger).collect()}
    assert got == {1: ("new", "N"), 2: ("historical", "Y"), 3: ("incomplete", "N")}


def test_listed_files_missing_is_warning_and_missing_feed_is_error(spark):
    body = '{"path": "/feeds/9100/%s/2026020105/20260201060000", "files": [{"name": "a.avro"}, {"name": "b.avro"}]}'
    rows = [(man("standard_feed", "2026020105", "20260201060000"), 10, TS, body % "standard_feed"),
            (man("auction_kv_labels_feed", "2026020105", "20260201060000"), 10, TS, body % "auction_kv_labels_feed"),
            ("feeds/9100/standard_feed/2026020105/20260201060000/a.avro", 10, TS, None)]
    landing = spark.createDataFrame(rows, SCHEMA)
    mf = landing_src.manifests(landing, with_content=True)
    listed = landing_src.expand_manifests(mf.select("member_id", "feed", "content"))
    got = {r.file_path.split("/")[2] + "/" + r.file_path[-6:]: r.severity
           for r in delivery.check_listed_files(listed, landing).collect()}
    assert got == {"standard_feed/a.avro": "ok", "standard_feed/b.avro": "warning",
                   "auction_kv_labels_feed/a.avro": "error", "auction_kv_labels_feed/b.avro": "error"}


def test_marker_pairs(spark):
    rows = [("reference/ADSERVER_PRD_20260201000000_REFERENCE.tar.gz", 5, TS, None),
            ("reference/ADSERVER_PRD_20260202000000_REFERENCE.tar.gz.tag", 0, TS, None),
            ("optin/optin_1_list_20260201_csv.zip", 5, TS, None),
            ("optin/optin_1_list_20260201_csv.zip.done", 0, TS, None)]
    got = {r.bundle_name: r.status for r in delivery.pair_markers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"ADSERVER_PRD_20260201000000_REFERENCE.tar.gz": "marker_missing",
                   "ADSERVER_PRD_20260202000000_REFERENCE.tar.gz": "data_missing",
                   "optin_1_list_20260201_csv.zip": "ready"}


def test_superseded_manifests_match_sql(spark, root):
    sql = """
    WITH m AS (
      SELECT object_name,
             regexp_extract(object_name, '^manifests/([a-z_]+)-([0-9]+)-([0-9]{10})-([0-9]{14})\\.json$', 1) feed,
             regexp_extract(object_name, '^manifests/([a-z_]+)-([0-9]+)-([0-9]{10})-([0-9]{14})\\.json$', 2) mem,
             regexp_extract(object_name, '^manifests/([a-z_]+)-([0-9]+)-([0-9]{10})-([0-9]{14})\\.json$', 3) hr,
             regexp_extract(object_name, '^manifests/([a-z_]+)-([0-9]+)-([0-9]{10})-([0-9]{14})\\.json$', 4) st
      FROM landing_files
      WHERE regexp_full_match(object_name, '^manifests/(standard_feed|auction_kv_labels_feed)-[0-9]+-[0-9]{10}-[0-9]{14}\\.json$'))
    SELECT object_name, CASE WHEN st = max(st) OVER (PARTITION BY feed, mem, hr) THEN 'N' ELSE 'Y' END d
    FROM m WHERE try_strptime(hr, '%Y%m%d%H') IS NOT NULL AND try_strptime(st, '%Y%m%d%H%M%S') IS NOT NULL"""
    want = dict(duck_connection(root).execute(sql).fetchall())
    got = {r.object_name: r.duplicate_manifest_ind for r in tx.superseded_manifests(spark, root).collect()}
    assert got == want


def test_control_totals_zero_for_missing_empty_and_header_only(spark, root):
    rows = {r.transaction_dt: r for r in tx.control_totals(spark, root).collect()}
    assert len(rows) == 10
    missing = [d for d, r in rows.items() if not r.has_report]
    assert all(rows[d].imps == 0 and rows[d].clicks == 0 for d in missing)
    zero_with_report = [d for d, r in rows.items() if r.has_report and r.imps == 0]
    assert zero_with_report  # the empty and the header-only report


def test_archive_plan_reasons(spark, root):
    t = tx._tables(spark, root)
    flagged = delivery.flag_superseded(landing_src.manifests(t.landing_files, with_content=True))
    processed = tx.members_of(t.landing_files).withColumn("transaction_dt", F.lit(dt.date(2026, 2, 1)))
    plan = delivery.archive_plan(flagged, t.landing_files, processed, dt.date(2026, 2, 6))
    reasons = {r.reason for r in plan.select("reason").distinct().collect()}
    assert reasons == {"superseded", "processed", "expired", "pending"}
    bad = plan.filter(((F.col("reason") == "pending") & F.col("destination").isNotNull())
                      | ((F.col("reason") == "superseded") & ~F.col("destination").startswith("duplicates/")))
    assert bad.count() == 0
