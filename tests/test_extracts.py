"""Reseller and shopping extracts: round trips, subscriptions and a plain-pandas summary."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from tarmac.plans import reseller

UTC = dt.timezone.utc


def test_reseller_file_equals_rows(spark, root):
    rows = reseller.reseller_extract_rows(spark, root)
    back = reseller.reseller_extract_file(spark, root)
    assert sorted(map(tuple, back.drop("file_name").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert {r.file_name for r in back.select("file_name").distinct().collect()} == {"PCC_IMPRESSIONS_20260211-0300"}
