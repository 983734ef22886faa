"""The daily fact and its parts, compared with independent DuckDB statements."""

from __future__ import annotations

import pytest

from tarmac.plans import reference_sql, transactions
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["auction_totals", "auction_labels", "daily_transaction_fact",
                                  "action_coded_fact"])
def test_fact_queries_match_sql(spark, root, name):
    df = getattr(transactions, name)(spark, root)
    assert_same_rows(df, reference_sql(name), root)
