"""Every batch job equals its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from larkspur.jobs import catalogue, catalogue_sql, sensors, sensors_sql, text, text_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

JOBS = {
    **{name: (getattr(catalogue, name), sql) for name, sql in catalogue_sql.REFERENCE_SQL.items()},
    **{name: (getattr(sensors, name), sql) for name, sql in sensors_sql.REFERENCE_SQL.items()
       if hasattr(sensors, name)},
    **{name: (getattr(text, name), sql) for name, sql in text_sql.REFERENCE_SQL.items()
       if hasattr(text, name)},
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = JOBS[name]
    tables = data_dir(scale)
    df = job(spark, tables)
    columns, expected = duck_rows(tables, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", ["latest_per_key", "live_readings", "live_reading_values",
                                  "store_merge"])
def test_store_queries_match_at_the_larger_scale(spark, name):
    # sf0.1 holds keys whose last write has a null temperature after a non-null one.
    job, sql = JOBS[name]
    tables = data_dir("sf0.1")
    columns, expected = duck_rows(tables, sql)
    df = job(spark, tables)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
