"""Each batch plan against a DuckDB statement of what it returns, over the shared tables."""

import pytest

from compare import diff, duckdb_result
from gustline.plans import growth, history
from gustline.plans import sql as plan_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_growth_within_five_percent_on_every_day(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    estimates = {str(r["day"]): r["n_keys"] for r in growth.run_key_growth(spark, data_dir).collect()}
    exact = {str(r.day)[:10]: r.n_keys for r in duckdb_result(plan_sql.text("keys_by_day"), data_dir).itertuples()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[day] - n) <= 0.05 * n for day, n in exact.items())
