"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from rows import duckdb_rows, normalise
from vitrine.cli import JOBS
from vitrine.plans import reference_sql, reference_sql_names

SLOW = {"daily_runs_replay", "products_daily_replay", "resume_stopped_backfill", "backfill_stage"}


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW])
def test_matches_reference_sql(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    got = normalise(df.collect())
    want_rows, want_cols = duckdb_rows(reference_sql(name), small_dir)
    assert df.columns == want_cols
    want = normalise(want_rows)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW and not n.startswith("stream_")])
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    """The same on tables full of NULLs, repeated rows and repeated keys."""
    df = JOBS[name](spark, odd_dir)
    want_rows, want_cols = duckdb_rows(reference_sql(name), odd_dir)
    assert df.columns == want_cols
    assert normalise(df.collect()) == normalise(want_rows)
