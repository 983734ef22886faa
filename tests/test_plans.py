"""Plan shape: no nested-loop or cartesian joins, no per-row Python, pruned scans, pushed filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tarmac.plans import dimensions as dim
from tarmac.plans import optins as opt
from tarmac.plans import reseller as rs
from tarmac.plans import transactions as tx

QUERIES = [tx.daily_transaction_fact, tx.action_coded_fact, tx.listed_file_check, tx.duplicate_fact_rows,
           dim.repaired_campaign_history, dim.campaign_false_closes, opt.applied_optin_rules, opt.optin_extract,
           opt.membership_delta, rs.reseller_extract_rows]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_nested_loops_or_python(spark, root, fn):
    plan = plan_of(fn(spark, root))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(tx.unknown_placements(spark, root))
    std_scan = [m for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "tag_id" in m][0]
    assert sorted(c.split("#")[0] for c in std_scan.split(",")) == ["file_name", "is_imp", "tag_id"]
