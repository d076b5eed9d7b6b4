"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from larkspur.jobs import sensors, sensors_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("name", ["live_readings", "expire_after", "device_hourly_stats",
                                  "store_merge", "late_readings"])
def test_same_answer_in_another_session_time_zone(spark, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a half-hour offset
    try:
        rows = getattr(sensors, name)(spark, data_dir("sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    _, expected = duck_rows(data_dir("sf0.01"), sensors_sql.REFERENCE_SQL[name])
    assert_same_rows(rows, expected)
