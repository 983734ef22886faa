"""Streams over the landing listing give the same results as the batch jobs, also after a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators.dml import read_current_version
from tarmac.plans import dimensions as dim
from tarmac.plans import optins as opt
from tarmac.plans import transactions as tx
from tarmac.sources.tables import Tables
from tarmac.streaming import feeds, optins as optin_stream, snapshots


def rows(df):
    return sorted(map(repr, df.collect()))


def test_optin_bundles_give_the_same_state_in_any_order_of_landing(spark, small_root, tmp_path):
    """The markers land in two parts, greater bundle names first (the split is made up for the test)."""
    t = Tables(spark, small_root)
    batch = opt.run_optin_load(t, str(tmp_path / "batch"))
    listing, landed, out = t.landing_files, tmp_path / "landed", str(tmp_path / "stream")
    landed.mkdir()
    markers = sorted(r[0] for r in listing.filter("object_name like 'optin/%.done'").select("object_name").collect())
    late = F.col("object_name").isin(markers[:len(markers) // 2])
    for i, part in enumerate([listing.filter(~late), listing.filter(late)]):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        data = next((tmp_path / f"part{i}").glob("*.parquet")).read_bytes()
        (landed / f"landing_files_{i}.parquet").write_bytes(data)
        result = optin_stream.ingest_optin_bundles(t, str(landed), out)
        assert (rows(result) == rows(batch)) == (i == 1)
    stored = read_current_version(spark, f"{out}/applied_rules", opt.STORED_RULES_SCHEMA)
    count = stored.count()
    assert rows(optin_stream.ingest_optin_bundles(t, str(landed), out)) == rows(batch)
    assert rows(opt.run_optin_load(t, out)) == rows(batch)
    stored = read_current_version(spark, f"{out}/applied_rules", opt.STORED_RULES_SCHEMA)
    assert stored.count() == stored.distinct().count() == count


def test_feed_stream_loads_every_closed_day_once(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    out = str(tmp_path / "feeds")
    fact = feeds.ingest_feed_deliveries(t, small_root, out, null_policy="report")
    # Late rows in files of the newest day, which is not closed yet, belong to their own day already.
    want = tx.action_coded_fact(spark, small_root).join(fact.select("transaction_dt").distinct(), "transaction_dt", "left_semi")
    columns = [c for c in fact.columns if c != "load_dt"]
    assert rows(fact.select(columns)) == rows(want.select(columns))
    again = feeds.ingest_feed_deliveries(t, small_root, out, null_policy="report")
    assert rows(again) == rows(fact)


def test_snapshot_stream_equals_repaired_history_of_checked_archives(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    history = snapshots.ingest_reference_snapshots(t, small_root, str(tmp_path / "snaps"), dt.date(2026, 2, 12))
    lines, found = dim.ready_lines(t)
    checked = lines.join(found.select("snapshot_name"), "snapshot_name", "left_anti")
    want = dim.scd.purge_closed(dim.history_of(checked, "campaign", repair=True), dt.date(2026, 2, 12), 37)
    assert rows(history.select(*want.columns)) == rows(want)


def test_feed_stream_restart_changes_nothing(spark, small_root, tmp_path):
    """The listing lands in two parts (split by delivery time, made up for the test).

    One run that takes the parts as two micro-batches and two runs with a
    stop between the parts publish the same fact.
    """
    t = Tables(spark, small_root)
    listing = t.landing_files
    cut = listing.agg(F.percentile_approx("updated_ts", 0.6)).first()[0]
    parts = []
    for i, cond in enumerate([F.col("updated_ts") <= cut, ~(F.col("updated_ts") <= cut)], start=1):
        listing.filter(cond).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        parts.append(next((tmp_path / f"part{i}").glob("*.parquet")).read_bytes())
    together, apart = tmp_path / "together", tmp_path / "apart"
    together.mkdir()
    apart.mkdir()
    for i, data in enumerate(parts, start=1):
        (together / f"landing_files_{i}.parquet").write_bytes(data)
    one_run = feeds.ingest_feed_deliveries(t, str(together), str(tmp_path / "out1"), null_policy="report",
                                           max_files_per_trigger=1)
    (apart / "landing_files_1.parquet").write_bytes(parts[0])
    first = feeds.ingest_feed_deliveries(t, str(apart), str(tmp_path / "out2"), null_policy="report")
    assert first.count() > 0
    (apart / "landing_files_2.parquet").write_bytes(parts[1])
    restarted = feeds.ingest_feed_deliveries(t, str(apart), str(tmp_path / "out2"), null_policy="report")
    assert rows(restarted) == rows(one_run)
