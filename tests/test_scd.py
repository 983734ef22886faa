"""History-keeping dimensions: edge cases, laws, and a snapshot-by-snapshot brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from tarmac.operators.dml import update_from
from tarmac.plans import dimensions as dim

OPEN = dt.datetime(9999, 12, 31)


def snaps(spark, rows):
    """Made-up snapshots: rows of (snapshot index, key, value)."""
    data = [(f"S{i}", k, v) for i, k, v in rows]
    used = spark.createDataFrame(
        [(f"S{i}", dt.datetime(2026, 2, i, tzinfo=dt.timezone.utc), i) for i in sorted({r[0] for r in rows})],
        "snapshot_name string, snapshot_ts timestamp, snap_idx int")
    return spark.createDataFrame(data, "snapshot_name string, k bigint, v string"), used


def versions(df):
    return sorted((r.k, r.v, r.effective_ts.day, None if r.discontinue_ts.year == 9999 else r.discontinue_ts.day)
                  for r in df.collect())


def brute_history(campaign: pd.DataFrame, order: list[str], times: dict[str, dt.datetime], repair: bool):
    """Apply snapshots one at a time to a list of versions (plain Python)."""
    tracked = ["campaign_name", "insertion_order_cd", "status", "start_dt", "end_dt"]
    history, open_by_key = [], {}
    prev_present = set()
    for i, name in enumerate(order):
        snap = campaign[campaign.snapshot_name == name]
        cur = {r.campaign_id: tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in tracked)
               for r in snap.itertuples()}
        nxt = {}
        if repair and i + 1 < len(order):
            s2 = campaign[campaign.snapshot_name == order[i + 1]]
            nxt = {r.campaign_id: tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in tracked)
                   for r in s2.itertuples()}
        ts = times[name].replace(tzinfo=None) if times[name].tzinfo else times[name]
        for key, vals in list(open_by_key.items()):
            if key not in cur:
                if repair and nxt.get(key) == vals[0]:
                    continue  # missing once and back unchanged: keep the version open
                history[vals[1]][-1] = ts
                del open_by_key[key]
            elif cur[key] != vals[0]:
                history[vals[1]][-1] = ts
                del open_by_key[key]
        for key, v in cur.items():
            if key not in open_by_key:
                history.append([key, *v, ts, OPEN])
                open_by_key[key] = (v, len(history) - 1)
        prev_present = set(cur)
    del prev_present
    return sorted(tuple(h) for h in history)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_snapshot_by_snapshot_application(spark, scale):
    lines = dim._lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    camp = dim.conform_campaigns(lines).toPandas()
    used = dim.st.used_snapshots(lines).orderBy("snap_idx").collect()
    order = [u.snapshot_name for u in used]
    times = {u.snapshot_name: u.snapshot_ts for u in used}
    for repair in (False, True):
        got = dim.history_of(lines, "campaign", repair=repair).collect()
        got_rows = sorted(
            (r.campaign_id, r.campaign_name, r.insertion_order_cd, r.status, r.start_dt, r.end_dt,
             r.effective_ts, r.discontinue_ts) for r in got)
        assert got_rows == brute_history(camp, order, times, repair)


def test_repaired_history_laws(spark, root):
    lines = dim._lines(spark, root)
    h = pd.DataFrame([r.asDict() for r in dim.history_of(lines, "campaign", repair=True).collect()])
    h["discontinue_ts"] = h.discontinue_ts.map(lambda t: t if t.year < 9999 else dt.datetime(2262, 1, 1))
    open_rows = h[h.discontinue_ts.dt.year == 2262]
    assert not open_rows.campaign_id.duplicated().any()
    for _, g in h.sort_values("effective_ts").groupby("campaign_id"):
        ends = g.discontinue_ts.tolist()
        starts = g.effective_ts.tolist()
        assert all(ends[i] <= starts[i + 1] for i in range(len(starts) - 1))
    used = dim.st.used_snapshots(lines).orderBy("snap_idx").collect()
    newest = dim.conform_campaigns(lines).filter(f"snapshot_name = '{used[-1].snapshot_name}'")
    assert set(open_rows.campaign_id) == {r.campaign_id for r in newest.collect()}


def test_category_timestamps_pivot(spark):
    df = spark.createDataFrame([("28-12-24 00.00.00",), ("01-02-99 13.05.59",), ("bad",)], "s string")
    got = [r[0] for r in df.select(dim.repair_timestamps(df.s)).collect()]
    assert got[0] == dt.datetime(2024, 12, 28) and got[1] == dt.datetime(1999, 2, 1, 13, 5, 59)
    assert got[2] is None


def test_row_count_check_counts_newlines(spark):
    # Made-up archive: a header and 3 rows with a matching sidecar, and a sidecar that disagrees.
    rows = [("A", "X.txt", 1, "h"), ("A", "X.txt", 2, "1"), ("A", "X.txt", 3, "2"), ("A", "X.txt", 4, "3"),
            ("A", "X.txt.aud", 1, "3"), ("A", "Y.txt", 1, "h"), ("A", "Y.txt", 2, "1"), ("A", "Y.txt.aud", 1, " 5\r")]
    lines = spark.createDataFrame(rows, "snapshot_name string, member_name string, line_no bigint, line_txt string")
    got = [(r.member_name, r.counted_rows, r.declared_rows) for r in dim.row_count_check(lines).collect()]
    assert got == [("Y.txt", 1, 5)]


def test_exceptions_round_trip(spark, root):
    lines = dim._lines(spark, root)
    fc = dim.false_closes_of(lines).select("campaign_id", "effective_ts", "discontinue_ts")
    back = dim.dimension_exceptions(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fc.collect()))


def test_update_from_sets_matched_rows_only(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, v string, n bigint")
    source = spark.createDataFrame([(2, "B")], "k bigint, nv string")
    got = sorted(map(tuple, update_from(target, source, ["k"], {"v": "nv"}).collect()))
    assert got == [(1, "a", 10), (2, "B", 20)]


def test_delivered_histories_pass_over_incomplete_archives_and_keep_last_lines(spark):
    """Three made-up archives: the second lacks the member, the third repeats a key."""
    name = "ADSERVER_PRD_2026020{}000000_REFERENCE.tar.gz"
    lines = [(name.format(1), "Advertiser.txt", 1, "h"), (name.format(1), "Advertiser.txt", 2, "A|^ One|^A\r"),
             (name.format(2), "Site.txt", 1, "h"),
             (name.format(3), "Advertiser.txt", 1, "h"), (name.format(3), "Advertiser.txt", 2, "A|^Two|^A"),
             (name.format(3), "Advertiser.txt", 3, "A|^ One|^A"), (name.format(3), "Advertiser.txt", 4, "B|^^x|^")]
    frame = spark.createDataFrame(lines, "snapshot_name string, member_name string, line_no bigint, line_txt string")
    got = dim.delivered_history(frame, "advertiser").orderBy("key_txt").collect()
    assert [(r.key_txt, r.tracked_txt, r.effective_ts.day, r.discontinue_ts.year) for r in got] == [
        ("A", " One|^A", 1, 9999), ("B", "^x|^", 3, 9999)]
