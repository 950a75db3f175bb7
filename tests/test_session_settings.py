"""Results must not depend on the session time zone or on ANSI mode."""

import os

import pytest

from tests.oracle import assert_same, duck
from tillroll.plans import expected_sql as sql
from tillroll.plans import jobs, runs

CASES = [
    (jobs.late_export_lines, sql.LATE_EXPORT_LINES_SQL),
    (jobs.daily_totals, sql.ORDER_BY_DATE_SQL),
    (jobs.rfm_line_grain, sql.RFM_METRICS_SQL),
    (jobs.staff_q1_commission, sql.STAFF_Q1_COMMISSION_SQL),
    (runs.stream_sales_ingest, sql.STREAM_SALES_INGEST_SQL),
]


@pytest.fixture
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,statement", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_same_results_in_another_time_zone(other_settings, data_root, job, statement):
    d = os.path.join(data_root, "sf0.001")
    assert_same(job(other_settings, d), duck(d), statement)
