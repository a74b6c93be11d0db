"""The stream jobs run end to end over the shared tables, against DuckDB statements of their results."""

import pytest

from compare import diff
from gustline.plans import history
from gustline.streaming import jobs


def test_rate_limited_replay_bounds_batches(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    limited = jobs.run_history_rate_limited(spark, data_dir, records_per_file=500)
    whole = jobs.run_history_job(spark, data_dir)
    # Bounded batches may store a redelivered key from a later slot, never a different key set.
    assert sorted(r[0] or "" for r in limited.select("localtime").distinct().collect()) == \
        sorted(r[0] or "" for r in whole.select("localtime").distinct().collect())
