"""Loading days one after another, in any order and repeatedly, keeps every day whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import dml
from tarmac.plans import transactions as tx
from tarmac.session import new_work_dir
from tarmac.sources.tables import Tables

DAYS = [dt.date(2026, 2, d) for d in (6, 7, 8)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_published_days_equal_the_fact_of_all_deliveries(spark, small_root, order):
    got = tx.event_day_reload(spark, small_root, tuple(DAYS[i] for i in order))
    columns = [c for c in got.columns if c != "load_dt"]
    want = tx.action_coded_fact(spark, small_root).join(got.select("transaction_dt").distinct(), "transaction_dt", "left_semi")
    assert got.count() == want.count() > 0
    assert got.select(columns).exceptAll(want.select(columns)).isEmpty()


def test_repeated_run_keeps_the_history_it_wrote(spark, small_root):
    tables, warehouse = Tables(spark, small_root), tx.Warehouse(new_work_dir(spark, "repeat"))
    tx.run_transaction_load(tables, warehouse, day=DAYS[0], null_policy="report", run_id="first")
    seen = []
    for hour in (1, 2):
        tx.run_transaction_load(tables, warehouse, day=DAYS[0], null_policy="report", run_id="second",
                                run_ts=dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc))
        history = spark.read.parquet(warehouse.history).where(F.col("batch") == "second")
        seen.append(sorted(map(tuple, history.groupBy("transaction_dt", "load_ts").count().collect())))
    assert seen[0] == seen[1] != []


def test_newest_complete_version_is_read(spark):
    folder = new_work_dir(spark, "versions")
    assert dml.read_current_version(spark, folder, "id bigint").isEmpty()
    for n in (1, 2):
        dml.write_version(spark.range(n), folder, "same")
    spark.range(9).write.parquet(f"{folder}/v=half-written")
    assert dml.read_current_version(spark, folder, "id bigint").count() == 2


def test_daily_load_publishes_and_logs(spark, small_root):
    warehouse = tx.Warehouse(new_work_dir(spark, "published"))
    staged = tx.load_transactions(spark, small_root, warehouse)
    fact, audit = spark.read.parquet(warehouse.fact), spark.read.parquet(warehouse.audit)
    days = {r[0] for r in staged.select("transaction_dt").distinct().collect()}
    assert tx.DAY in days == {r[0] for r in fact.select("transaction_dt").distinct().collect()}
    assert audit.where(F.col("transaction_dt") == F.lit(tx.DAY)).count() >= 1
    ledger = dml.read_current_version(spark, warehouse.ledger, tx.LEDGER_SCHEMA)
    assert ledger.where((F.col("transaction_dt") == F.lit(tx.DAY)) & (F.col("processed_flag") == "Y")).count() >= 1
    published = fact.count()
    tx.run_transaction_load(Tables(spark, small_root), warehouse, day=tx.DAY, null_policy="report", run_id="again")
    assert spark.read.parquet(warehouse.history).where(F.col("batch") == "again").count() == published


def test_findings_name_only_pages_that_earlier_days_did_not_have(spark, small_root):
    found = tx.load_findings(spark, small_root).where(F.col("check") == "new_unmapped_pages")
    assert {r.subject for r in found.collect()} == {r[0] for r in tx.new_unmapped_pages(spark, small_root).collect()}
