"""Fact, DML and audit rules on small hand-built tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import audit, dml, fact
from tarmac.operators.fact import FACT_COLUMNS
from tarmac.plans import transactions as tx

UTC = dt.timezone.utc
D1 = dt.date(2026, 2, 1)
EPOCH = 1769904000  # 2026-02-01 00:00:00 UTC


def std(spark, rows):
    cols = ("auction_id_64 bigint, date_time bigint, is_imp bigint, publisher_id bigint, site_id bigint, "
            "tag_id bigint, insertion_order_id bigint, line_item_id bigint, creative_id bigint, is_click bigint")
    return spark.createDataFrame(rows, cols)


def kv(spark, rows):
    return spark.createDataFrame(rows, "date_time bigint, auction_id_64 bigint, key string, value string")


def test_labels_take_greatest_value_and_ignore_unknown_keys(spark):
    labels = fact.auction_labels(kv(spark, [(EPOCH, 1, "pcc", "AB12"), (EPOCH, 1, "pcc", "ab12"),
                                            (EPOCH, 1, "cur", "EUR"), (EPOCH, 1, "pdt", "20261345")]))
    r = labels.collect()[0]
    assert (r.pcc, r.pdt_raw, r.segment_start_dt, r.host_cd) == ("ab12", "20261345", None, None)


def test_fact_keeps_unlabelled_auctions_and_drops_unknown_tags(spark):
    s = std(spark, [(1, EPOCH, 1, 1, 1, 10, 1, 5, 7, 0), (1, EPOCH + 5, 0, 1, 1, 10, 1, 5, 7, 1),
                    (2, EPOCH, 1, 1, 1, 99, 1, 5, 7, 0)])
    pl = spark.createDataFrame([(10, "SITE", "pg", "x01")], "placement_id bigint, publisher_name string, "
                               "page_cd string, position string")
    f = fact.transaction_fact(fact.auction_totals(s), fact.auction_labels(kv(spark, [(EPOCH, 9, "hst", "h")])),
                              pl, D1).collect()
    assert len(f) == 1 and (f[0].impressions, f[0].clicks, f[0].host_cd, f[0].site_cd) == (1, 1, None, "SITE")
    unknown = fact.unknown_placements(s, pl).collect()
    assert [(r.tag_id, r.impressions) for r in unknown] == [(99, 1)]


def test_auction_labelled_on_two_days_counts_twice_unless_matched_by_day(spark):
    s = std(spark, [(1, EPOCH, 1, 1, 1, 10, 1, 5, 7, 0)])
    k = kv(spark, [(EPOCH, 1, "pcc", "P1"), (EPOCH + 86400, 1, "pcc", "P1")])
    pl = spark.createDataFrame([(10, "S", "pg", "x")], "placement_id bigint, publisher_name string, "
                               "page_cd string, position string")
    both = fact.transaction_fact(fact.auction_totals(s), fact.auction_labels(k), pl, D1)
    assert both.agg({"impressions": "sum"}).first()[0] == 2
    one = fact.transaction_fact(fact.auction_totals(s), fact.auction_labels(k), pl, D1, match_day=True)
    assert one.agg({"impressions": "sum"}).first()[0] == 1


def test_action_codes(spark):
    f = spark.createDataFrame([("HOME",), ("NOPE",), (None,), ("NOACT",)], "page_cd string")
    m = spark.createDataFrame([("HOME", "HOM"), ("NOACT", None)], "page_cd string, action_cd string")
    got = {r.page_cd: r.action_cd for r in fact.map_action_codes(f, m).collect()}
    assert got == {"HOME": "HOM", "NOPE": "OTH", None: None, "NOACT": "OTH"}
    dup = m.unionByName(spark.createDataFrame([("HOME", "X")], "page_cd string, action_cd string"))
    with pytest.raises(fact.DuplicateKeyError):
        fact.map_action_codes(f, dup)


def coded_rows(spark, rows):
    data = [(d, c, 1, "S", "P", "x", "H", "OTH", "PC", None, "a", "A", "b", "B", imp, 0, ld) for d, c, imp, ld in rows]
    schema = tx.FACT_SCHEMA
    return spark.createDataFrame(data, schema).select(*FACT_COLUMNS)


def test_duplicate_groups_and_rows(spark):
    f = coded_rows(spark, [(D1, 1, 1, D1)] * 3 + [(D1, 2, 1, D1)] * 2 + [(D1, 3, 1, D1)])
    assert audit.duplicate_groups(f).first().duplicate_groups == 2
    assert [(r.transaction_dt, r.duplicated_rows) for r in audit.duplicate_rows(f).collect()] == [(D1, 5)]


def test_loading_a_day_twice_changes_nothing(spark):
    d2 = dt.date(2026, 2, 2)
    target = coded_rows(spark, [(D1, 1, 5, D1), (d2, 1, 7, D1)])
    staged = coded_rows(spark, [(d2, 1, 8, d2), (d2, 2, 1, d2)])
    once = dml.replace_days(target, staged)
    twice = dml.replace_days(once, staged)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    hist = dml.displaced_rows(target, staged, dt.datetime(2026, 2, 3, tzinfo=UTC))
    assert [(r.transaction_dt, r.impressions, r.original_load_dt) for r in hist.collect()] == [(d2, 7, D1)]
    removed = {r.transaction_dt: r.rows_removed_count for r in dml.removed_row_counts(hist, staged).collect()}
    assert removed == {d2: 1}


def test_job_publishes_and_is_idempotent(spark, tmp_path, small_root):
    t = tx._tables(spark, small_root)
    wh = tx.Warehouse(str(tmp_path / "wh"))
    day = dt.date(2026, 2, 5)
    first = tx.run_transaction_load(t, wh, day=day, null_policy="report")
    assert first.published
    before = sorted(map(tuple, spark.read.parquet(wh.fact).collect()), key=repr)
    tx.run_transaction_load(t, wh, day=day, null_policy="report")
    after = sorted(map(tuple, spark.read.parquet(wh.fact).collect()), key=repr)
    assert before == after
    report = {r.offset_days: r for r in first.report.collect()}
    assert set(report) == {0, 1, 7}
    assert report[7].has_audit is False and report[7].imps_diff == 0
    # The second run displaced exactly the rows the first run published for the staged days.
    staged_days = [r.transaction_dt for r in first.staged.select("transaction_dt").distinct().collect()]
    published = spark.read.parquet(wh.fact).filter(F.col("transaction_dt").isin(staged_days))
    assert spark.read.parquet(wh.history).count() == published.count()


def test_null_policy_reject_publishes_nothing(spark, tmp_path, small_root):
    t = tx._tables(spark, small_root)
    nulls = tx.feed_null_violations(spark, small_root).count()
    wh = tx.Warehouse(str(tmp_path / "wh"))
    res = tx.run_transaction_load(t, wh, day=dt.date(2026, 2, 5))
    if nulls:
        assert not res.published
    assert res.staged is not None


def test_reconciliation_without_audit_rows(spark):
    a = spark.createDataFrame([], audit.AUDIT_SCHEMA)
    rows = audit.reconciliation_report(a, dt.date(2026, 2, 9)).collect()
    assert {(r.offset_days, r.apn_impressions, r.loaded_impressions, r.has_audit, r.status) for r in rows} == {
        (0, 0, 0, False, "SUCCESS"), (1, 0, 0, False, "SUCCESS"), (7, 0, 0, False, "SUCCESS")}


def test_freshness_newest_exactly_days_old_is_stale(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 9, 6, tzinfo=UTC),)], "record_load_ts timestamp")
    assert audit.check_freshness(df, "record_load_ts", 3, dt.date(2026, 2, 12)).first().status == "WARNING"
    assert audit.check_freshness(df, "record_load_ts", 3, dt.date(2026, 2, 11)).first().status == "OK"
