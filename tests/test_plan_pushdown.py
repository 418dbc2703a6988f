"""Time-bounded reports push their bounds into the parquet scan and read only needed columns."""

import re

from turnstile.operators import attendance, revenue, tenants
from turnstile.plans import EXPORT_AS_OF
from turnstile.sources.tables import Tables


def _scans(df):
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_revenue_scan_gets_status_and_time_bounds(spark, sf001):
    plan = _scans(revenue.revenue_by_method(Tables(spark, sf001), EXPORT_AS_OF))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,pagado\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at,", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(created_at,", plan)
    schema = re.search(r"ReadSchema: (struct<[^>]*amount[^>]*>)", plan).group(1)
    assert "notes" not in schema and "payphone_response" not in schema


def test_checkin_scan_gets_time_bounds(spark, sf001):
    plan = _scans(attendance.recent_checkins(Tables(spark, sf001), "2024-12-31T22:00:00+00:00"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(check_in_time,", plan)
    plan = _scans(tenants.front_desk_kpis(Tables(spark, sf001), EXPORT_AS_OF))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(check_in_time,", plan)
    assert "notes" not in re.search(r"ReadSchema: (struct<[^>]*check_in_time[^>]*>)", plan).group(1)
