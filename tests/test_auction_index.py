"""The auction index names the files that a day's load has to read. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import dml
from tarmac.operators.fact import name_ranges
from tarmac.plans import transactions as tx
from tarmac.plans.auction_index import AuctionIndex
from tarmac.session import new_work_dir
from tarmac.sources.tables import Tables

DAY = dt.date(2026, 2, 7)


def test_days_and_labels_equal_a_search_of_both_feeds(spark, small_root):
    t = Tables(spark, small_root)
    early = t.with_table("landing_files", t.landing_files.where(~F.col("object_name").rlike("/2026020[89]|/20260210")))
    folder = new_work_dir(spark, "auction-index")
    AuctionIndex(early, folder).update()
    index = AuctionIndex(t, folder).update().update()
    std = tx.current_std_rows(t)
    auctions = std.where(F.to_date(F.timestamp_seconds("date_time")) == F.lit(DAY)).select("auction_id_64")
    want = tx.current_kv_rows(t).join(auctions, "auction_id_64", "left_semi").select(t.kv_feed.columns)
    got = index.labels(auctions).select(t.kv_feed.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
    assert [r[0] for r in index.event_days(auctions).collect()].count(DAY) == 1


def test_a_day_reads_only_the_files_that_hold_its_labels(spark, small_root):
    t = Tables(spark, small_root)
    index = AuctionIndex(t, new_work_dir(spark, "auction-index")).update()
    std = tx.current_std_rows(t).where(F.to_date(F.timestamp_seconds("date_time")) == F.lit(DAY))
    plan = index.labels(std)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "kv_feed" in line]
    assert scans and all("GreaterThanOrEqual(file_name" in line for line in scans)


def test_whole_days_read_their_events_once(spark, small_root):
    t = Tables(spark, small_root)
    for index in (None, AuctionIndex(t, new_work_dir(spark, "auction-index")).update()):
        plan = tx.whole_days(t, [DAY], tx.LOAD_DT, index)._jdf.queryExecution().executedPlan().toString()
        assert sum("FileScan" in line and "std_feed" in line for line in plan.splitlines()) == 1


def test_published_rows_move_to_history_without_a_shuffle(spark, tmp_path):
    spark.range(9).selectExpr("date'2026-02-07' + cast(id % 3 as int) as transaction_dt", "date'2026-02-12' as load_dt").write.parquet(f"{tmp_path}/fact")
    staged = spark.createDataFrame([(DAY,)] * 2, "transaction_dt date").checkpoint()
    rows = dml.displaced_rows(spark.read.parquet(f"{tmp_path}/fact"), staged, tx.RUN_TS)
    assert [r.transaction_dt for r in rows.collect()] == [DAY] * 3
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()


def test_ranges_cover_all_names_and_stay_few(spark):
    names = [f"feeds/{member}/standard_feed/202602{day:02}{hour:02}/x/part.avro"
             for member in (1, 2, 30) for day in (1, 2, 9, 11) for hour in (0, 23)]
    df = spark.createDataFrame([(n,) for n in [*names, None, "odd name"]], "file_name string")
    for most, count in ((64, 13), (4, 4), (1, 1)):
        ranges = name_ranges(df, most)
        assert len(ranges) == count
        assert all(any(lo <= n <= hi for lo, hi in ranges) for n in [*names, "odd name"])
