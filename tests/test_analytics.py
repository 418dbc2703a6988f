"""Analytics and approximate reports against exact or held-out checks."""

import bisect
import collections
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tiny import tables
from turnstile.operators import analytics, attendance, common, revenue
from turnstile.plans import EXPORT_AS_OF
from turnstile.sources.tables import Tables


def test_churn_scores_every_live_term_and_beats_chance(spark, sf001):
    t = Tables(spark, sf001)
    scores, metrics = analytics.churn_risk_scores(t, EXPORT_AS_OF)
    rows = scores.collect()
    live = {r.id for r in common.live_memberships(t, EXPORT_AS_OF).select("id").collect()}
    assert {r.membership_id for r in rows} == live
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    assert metrics["held_out_rows"] > 100 and metrics["held_out_auc"] > 0.55


def test_recent_checkins_sweep_matches_pairwise_count(spark, sf001):
    t = Tables(spark, sf001)
    feats = {r.id: r for r in analytics.term_features(t, EXPORT_AS_OF).collect()}
    days = collections.defaultdict(list)
    for r in common.local_checkins(t).select("gym_id", "user_id", "local_date").collect():
        days[(r.gym_id, r.user_id)].append(r.local_date)
    for v in days.values():
        v.sort()
    terms = common.with_clock(t.memberships.filter(F.col("status").isin("active", "expired")), t, EXPORT_AS_OF).collect()
    checked = 0
    for m in terms:
        d = days.get((m.gym_id, m.user_id), [])
        day = min(max(m.start_date, m.end_date - dt.timedelta(days=7)), m.today - dt.timedelta(days=1))
        want = bisect.bisect_right(d, day) - bisect.bisect_right(d, day - dt.timedelta(days=30))
        assert (feats[m.id].scored_on, feats[m.id].recent_checkins) == (day, want), m.id
        checked += want > 0
    assert checked > 100


def test_later_events_change_no_feature(spark):
    gym = {"id": 1, "slug": "a", "name": "A", "timezone": "America/Guayaquil", "is_active": True}
    terms = [{"id": i, "user_id": 7, "gym_id": 1, "membership_type_id": 3, "start_date": start, "end_date": end, "status": status}
             for i, start, end, status in ((1, dt.date(2024, 1, 1), dt.date(2024, 1, 31), "expired"),
                                           (2, dt.date(2024, 6, 1), dt.date(2024, 12, 31), "active"))]

    def events(days):
        classes = [{"id": i, "gym_id": 1, "schedule_id": 1, "session_id": 1, "class_date": d, "start_time": 0, "end_time": 1,
                    "max_capacity": 9} for i, d in enumerate(days)]
        noon = [dt.datetime(d.year, d.month, d.day, 17, tzinfo=dt.timezone.utc) for d in days]
        return {"class_instances": classes,
                "bookings": [{"id": i, "gym_id": 1, "user_id": 7, "class_instance_id": i, "status": "no_show"} for i in range(len(days))],
                "attendance": [{"id": i, "gym_id": 1, "user_id": 7, "check_in_time": at} for i, at in enumerate(noon)],
                "payments": [{"id": i, "gym_id": 1, "user_id": 7, "amount": Decimal("1"), "status": "pagado", "created_at": at}
                             for i, at in enumerate(noon)]}

    def features(days):
        t = tables(spark, gyms=[gym], memberships=terms, **events(days))
        return {r.id: tuple(r[x] for x in analytics.FEATURES) for r in analytics.term_features(t, "2024-07-01T12:00:00").collect()}

    # The first term is measured on 24 January, the second on 30 June, the day before the scoring.
    early, middle, late = dt.date(2024, 1, 24), dt.date(2024, 1, 25), dt.date(2024, 7, 1)
    base = features([early])
    assert base[1][3:] == (1, 1, 1, 1) and base[2][3:] == (0, 1, 1, 1)
    assert features([early, late]) == base
    later = features([early, middle])
    assert later[1] == base[1] and later[2][3:] == (0, 2, 2, 2)


def test_approx_daily_visitors_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    est = {(r.gym_id, r.local_date): r.visitors_est for r in attendance.approx_daily_visitors(t).collect()}
    exact = {(r.gym_id, r.local_date): r.n for r in common.local_checkins(t).groupBy("gym_id", "local_date")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    small = [k for k, n in exact.items() if n < 100]
    assert all(est[k] == exact[k] for k in small)
    close = sum(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.gym_id, r.month_start): r for r in revenue.approx_payment_quantiles(t).collect()}
    p = common.with_clock(common.paid_payments(t).filter(F.col("created_at").isNotNull()), t, "1970-01-01", cols=("tz",))
    from turnstile.functions import timecols as tc
    p = p.withColumn("m", F.trunc(F.to_date(tc.to_local("created_at", F.col("tz"))), "MM"))
    groups = collections.defaultdict(list)
    for r in p.select("gym_id", "m", "amount").collect():
        groups[(r.gym_id, r.m)].append(r.amount)
    assert groups.keys() == got.keys()
    for k, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[k].payments == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            lo, hi = bisect.bisect_left(amounts, v), bisect.bisect_right(amounts, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
