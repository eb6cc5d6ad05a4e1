"""Jobs over the catalog table bring no copies together again and return the same trades."""

from __future__ import annotations

from compare import assert_same_rows

from tradeflow.operators.ticks import counted_trades
from tradeflow.plans.catalog import store_by_identity, trade_catalog
from tradeflow.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_needs_no_exchange(spark, odd_dir):
    landed = read_table(spark, odd_dir, "trade_ticks")
    stored = trade_catalog(spark, odd_dir, "catalog_test", 5)
    assert "Exchange" in plan(counted_trades(landed)) and "Exchange" not in plan(stored)
    assert_same_rows(stored.toPandas(), counted_trades(landed).toPandas())
    # A second table of equal layout joins without an exchange, and storing again replaces the rows.
    other = store_by_identity(landed.limit(100), "catalog_test_part", 5)
    joined = stored.join(other.hint("merge"), ["symbol", "trade_id"])
    assert "Exchange" not in plan(joined)
    assert store_by_identity(landed, "catalog_test_part", 5).count() == landed.count()
