"""Opt-in rules: a plain-Python validator and applier over the landed lines, plus edge cases."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pandas as pd
import pytest

from tarmac.operators import delivery, optin
from tarmac.operators.dml import read_current_version
from tarmac.plans import optins as opt
from tarmac.sources.tables import Tables
from tests.conftest import data_dir

HEADER = ["REGION_CODE", "COUNTRY_CODE", "AGENCY_CODE", "VENDOR_TYPE", "VENDOR_CODE", "ACTION_CODE"]
RULES = [({3}, r"[A-Za-z]{3}"), ({2}, r"\*\*|[A-Za-z]{2}"), ({4}, r"\*\*|[A-Za-z0-9]{4}"),
         ({3}, r"[A-Za-z]{3}"), ({2}, r"[A-Za-z0-9]{2}"), ({1}, r"[AaDd]")]


def strip(v):
    return v.strip(" \t")


def brute(lines: pd.DataFrame, agencies: pd.DataFrame):
    """Validate, check and apply every member in plain Python."""
    status_of, row_errors, rules = {}, [], []
    for (b, m), g in lines.sort_values("line_no").groupby(["bundle_name", "member_name"]):
        name = f"{b}/{m}"
        errs = 0
        if not m.endswith(".csv"):
            errs += 1
        elif not re.fullmatch(r"[A-Za-z0-9]{4}_2\d{3}[01]\d[0-3]\d(_GDS|_\d{2})?\.csv", m):
            errs += 1
        ls = [x[:-1] if x.endswith("\r") else x for x in g.line_txt]
        ls = [x for x in ls if x != ""]
        if not ls or [strip(c).upper() for c in ls[0].split(",")] != HEADER or len(ls) == 1:
            status_of[name] = "rejected"
            continue
        mine = []
        for i, line in enumerate(ls[1:], start=1):
            f = line.split(",")
            if len(f) != 6:
                mine.append((name, i, 0, "field_count"))
                if ";" in line:
                    mine.append((name, i, 0, "delimiter_hint"))
            for j, raw in enumerate(f[:6]):
                v = strip(raw)
                lengths, pat = RULES[j]
                if v == "":
                    mine += [(name, i, j + 1, "blank"), (name, i, j + 1, "length")]
                elif len(v) not in lengths and not (v == "**" and "*" in pat):
                    mine.append((name, i, j + 1, "length"))
                elif not re.fullmatch(pat, v):
                    mine.append((name, i, j + 1, "pattern"))
        row_errors += mine
        errs += len(mine)
        status_of[name] = "rejected" if errs else "accepted"
        if not errs:
            rules += [(b, m, i, *[strip(c).upper() for c in line.split(",")]) for i, line in enumerate(ls[1:], 1)]
    latest = agencies[agencies.record_load_ts == agencies.groupby("pcc").record_load_ts.transform("max")]
    regions, pccs = set(latest.region_cd), set(latest.pcc)
    countries = set(zip(latest.country_cd, latest.region_cd))
    accepted = sorted(n for n, v in status_of.items() if v == "accepted")
    ids = {n: i + 1 for i, n in enumerate(accepted)}
    applied = set()
    for b, m, line_id, r, c, a, vt, v, act in rules:
        if (r not in regions or (c != "**" and (c, r) not in countries) or (a != "**" and a not in pccs)
                or vt not in optin.VENDOR_TYPES or m[:4] not in pccs):
            continue
        fid = ids[f"{b}/{m}"]
        for row in latest.itertuples():
            if (c == "**" and a == "**" and row.region_cd == r) or \
               (c != "**" and a == "**" and row.region_cd == r and row.country_cd == c) or \
               (a != "**" and row.pcc == a):
                applied.add((fid, line_id, row.pcc, vt, v, act))
    return status_of, sorted(row_errors), applied


@pytest.fixture(scope="module")
def brute_result():
    root = data_dir("sf0.01")
    lines = pd.read_parquet(f"{root}/optin_lines.parquet")
    agencies = pd.read_parquet(f"{root}/agencies.parquet").drop_duplicates()
    return brute(lines, agencies)


def test_file_status_matches_plain_python(spark, root, brute_result):
    status_of, _, _ = brute_result
    got = {r.file_name: r.status for r in opt.quarantined_optin_files(spark, root).collect()}
    assert got == status_of


def test_row_errors_match_plain_python(spark, root, brute_result):
    _, row_errors, _ = brute_result
    got = sorted(tuple(r) for r in opt.optin_row_errors(spark, root).collect())
    assert got == row_errors


def test_applied_rules_match_plain_python(spark, root, brute_result):
    _, _, applied = brute_result
    got = {tuple(r) for r in opt.applied_optin_rules(spark, root).collect()}
    assert got == applied


def lines_of(spark, member, texts):
    # Made-up opt-in member lines for the edge cases.
    rows = [("optin_1_list_20240105_csv.zip", member, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "bundle_name string, member_name string, line_no bigint, line_txt string")


def test_file_name_classes(spark):
    names = ["AB12_20240105.csv", "AB12_20240105_GDS.csv", "AB12_20240105_01.csv", "AB12_20240105_gds.csv",
             "AB12_20240105.txt"]
    df = None
    for n in names:
        part = lines_of(spark, n, ["x"])
        df = part if df is None else df.unionByName(part)
    got = {r.member_name: (r.status, r.file_type) for r in optin.classify_files(df).collect()}
    assert got == {names[0]: ("ok", "A"), names[1]: ("ok", "G"), names[2]: ("ok", "Q"),
                   names[3]: ("bad_name", None), names[4]: ("bad_type", None)}


@pytest.mark.parametrize("line,expected", [
    ("NAM,**,**,AIR,XY,a", []),
    ("NAM,US,,AIR,XY,A", [(3, "blank"), (3, "length")]),
    ("NAM;US;AB12;AIR;XY;A", [(0, "delimiter_hint"), (0, "field_count"), (1, "length")]),
    ("_A^,US,AB12,AIR,XY,A", [(1, "pattern")]),
    ("NAM,US,AB12,AIR,XY,A,extra", [(0, "field_count")]),
    ("\tNAM ,US,AB12,AIR,XY,D\r", []),
])
def test_row_rules(spark, line, expected):
    v = optin.validate(lines_of(spark, "AB12_20240105.csv", [",".join(HEADER), line]))
    got = sorted((r.field_no, r.error) for r in v["row_errors"].collect())
    assert got == sorted(expected)


def test_header_cases(spark):
    cases = {"E1AA_20240105.csv": [""], "H1AA_20240105.csv": [",".join(HEADER)],
             "L1AA_20240105.csv": [" region_code ,country_code,agency_code,vendor_type,vendor_code,action_code",
                                   "NAM,US,AB12,AIR,XY,A"],
             "S1AA_20240105.csv": [";".join(HEADER), "NAM;US;AB12;AIR;XY;A"]}
    df = None
    for m, texts in cases.items():
        part = lines_of(spark, m, texts)
        df = part if df is None else df.unionByName(part)
    got = {r.file_name.split("/")[1]: (r.error, r.delimiter_hint) for r in optin.validate(df)["headers"].collect()}
    assert got == {"E1AA_20240105.csv": ("empty_file", False), "H1AA_20240105.csv": ("header_only", False),
                   "S1AA_20240105.csv": ("bad_header", True)}


def test_last_action_and_vendor_limit(spark):
    rows = [(1, 1, "P1", "AIR", "XY", "A"), (2, 1, "P1", "AIR", "XY", "D"),
            (3, 1, "P1", "AIR", "ZZ", "D"), (3, 2, "P1", "AIR", "ZZ", "A")]
    applied = spark.createDataFrame(rows, opt.APPLIED_SCHEMA)
    got = {r.vendor_cd: r.action_cd for r in optin.last_action(applied).collect()}
    assert got == {"XY": "D", "ZZ": "A"}
    many = [(1, i, "P2", "AIR", f"{i:02d}", "A") for i in range(201)]
    state = optin.last_action(spark.createDataFrame(many, opt.APPLIED_SCHEMA))
    assert [(r.pcc, r.vendor_count) for r in optin.vendor_breaches(state).collect()] == [("P2", 201)]
    assert optin.vendor_breaches(state.filter("vendor_cd != '00'")).count() == 0


def test_refresh_equals_rebuild(spark, root):
    t = opt._t(spark, root)
    rebuilt = optin.applied_rules(t.optin_lines, opt.master_of_day(t.agencies, opt.NEW_MASTER_DAY))["applied"]
    refreshed = opt.apply_membership_delta(spark, root)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_delta_finds_both_kinds_and_never_broadcasts_stored_rules(spark, tmp_path):
    rule = "a.csv", 1, "P1", "AIR", "XX"
    schema = opt.STORED_RULES_SCHEMA
    spark.createDataFrame([(*rule, "A"), (*rule, "A"), (*rule, "D")], schema).write.parquet(f"{tmp_path}/old")
    spark.createDataFrame([(*rule, "A"), ("b.csv", *rule[1:], "A"), ("b.csv", *rule[1:], "A")], schema).write.parquet(f"{tmp_path}/new")
    delta = optin.membership_delta(*(spark.read.schema(schema).parquet(f"{tmp_path}/{x}") for x in ("old", "new")))
    assert sorted((r.file_name, r.action_cd, r.delta_type) for r in delta.collect()) == [
        ("a.csv", "D", "D"), ("b.csv", "A", "A"), ("b.csv", "A", "A")]
    assert "Broadcast" not in delta._jdf.queryExecution().executedPlan().toString()


def test_extract_lists_sorted_vendors(spark, root):
    for r in opt.optin_extract(spark, root).collect():
        vendors = r.vendor_list.split(",")
        assert vendors == sorted(vendors) and len(vendors) == r.vendor_count


def test_file_ids_continue(spark):
    file_status = spark.createDataFrame([("b/2", "accepted"), ("a/1", "accepted"), ("c/3", "rejected")],
                                     "file_name string, status string")
    got = sorted(tuple(r) for r in optin.file_ids(file_status, 5).collect())
    assert got == [("a/1", 6), ("b/2", 7)]


def test_latest_agencies_keep_dropped_agencies(spark, root):
    t = opt._t(spark, root)
    latest = {r.pcc: r.record_load_ts for r in opt.latest_agency_rows(spark, root).collect()}
    newest = t.agencies.agg({"record_load_ts": "max"}).first()[0]
    assert any(ts < newest for ts in latest.values())


def test_odd_tables_match_plain_python(spark):
    root = data_dir("odd")
    lines = pd.read_parquet(f"{root}/optin_lines.parquet")
    agencies = pd.read_parquet(f"{root}/agencies.parquet").drop_duplicates()
    status_of, row_errors, applied = brute(lines, agencies)
    assert {r.file_name: r.status for r in opt.quarantined_optin_files(spark, root).collect()} == status_of
    assert sorted(tuple(r) for r in opt.optin_row_errors(spark, root).collect()) == row_errors
    assert {tuple(r) for r in opt.applied_optin_rules(spark, root).collect()} == applied


def test_refresh_job_equals_rebuild_and_an_empty_delta_writes_nothing(spark, small_root, tmp_path):
    t, out = Tables(spark, small_root), str(tmp_path / "refresh")
    checked = optin.validate(t.optin_lines)
    master = opt.master_of_day(t.agencies, opt.NEW_MASTER_DAY)
    opt.run_optin_refresh(t, out, opt.master_of_day(t.agencies, opt.OLD_MASTER_DAY), opt.OLD_MASTER_DAY, checked)
    got = opt.run_optin_refresh(t, out, master, opt.NEW_MASTER_DAY, checked)
    rebuilt = optin.optin_extract(optin.last_action(optin.applied_rules(t.optin_lines, master)["applied"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rebuilt.collect()))
    written = sorted((tmp_path / "refresh" / "state").iterdir())
    opt.run_optin_refresh(t, out, master, opt.NEW_MASTER_DAY + dt.timedelta(days=95), checked)
    assert sorted((tmp_path / "refresh" / "state").iterdir()) == written
    log = read_current_version(spark, f"{out}/refresh_counts", opt.COUNT_SCHEMA).collect()
    assert [(r.run_dt, r.delta_count) for r in log] == [(opt.NEW_MASTER_DAY + dt.timedelta(days=95), 0)]


def test_error_log_counts_match_the_quarantine(spark, root):
    """Each error has a text, and those of the first three checks number a file's error count."""
    t = Tables(spark, root)
    log = opt.optin_error_log(spark, root).collect()
    assert all(r.error_txt for r in log) and len({r[:4] for r in log}) == len(log)
    master = set(optin.MASTER_FIELDS) | {"sc_pcc"}
    got = Counter(r.file_name for r in log if r.error not in master)
    lines = t.optin_lines.join(delivery.pair_markers(t.landing_files).where("status = 'ready'"), "bundle_name", "left_semi")
    want = {r.file_name: r.error_count for r in optin.validate(lines)["file_status"].collect() if r.error_count}
    assert got == want
