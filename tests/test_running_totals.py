"""Running totals equal a plain count, whatever comes late, repeated or again after a stop."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from tests.tiny import frame, tables
from turnstile.streaming import streams, totals

GYMS = [{"id": 1, "timezone": "Asia/Kathmandu"}, {"id": 2, "timezone": None}]  # five hours and 45 minutes ahead; the default
GUAYAQUIL, KATHMANDU = dt.timedelta(hours=-5), dt.timedelta(hours=5, minutes=45)


def at(text):
    return dt.datetime.fromisoformat(text)


class Live:
    """A stream of one table, fed batch by batch; every batch restarts it from its checkpoint."""

    def __init__(self, spark, table, start):
        self.spark, self.table, self.begin, self.fed = spark, table, start, 0
        self.path = tempfile.mkdtemp(prefix="run-")
        self.out = f"{self.path}/out"

    def feed(self, rows):
        frame(self.spark, self.table, rows).coalesce(1).write.parquet(f"{self.path}/in/part-{self.fed}")
        self.fed += 1
        source = streams.table_stream(self.spark, f"{self.path}/in/part-*", self.table, 1)
        self.begin(source, self.out, f"{self.path}/checkpoint", available_now=True).awaitTermination()


def checkin(i, gym, when):
    return {"id": i, "gym_id": gym, "check_in_time": at(when)}


def test_checkins_late_and_repeated_rows_count_once(spark):
    t = tables(spark, gyms=GYMS)
    live = Live(spark, "attendance", streams.start_attendance_counts)
    batches = [
        [checkin(1, 1, "2024-03-01T18:10"), checkin(2, 1, "2024-03-01T18:20"), checkin(3, 2, "2024-03-02T04:59")],
        [checkin(4, 2, "2024-03-05T12:00"), checkin(4, 2, "2024-03-05T12:00"), {"id": 9, "gym_id": 1}],
        [checkin(2, 1, "2024-03-01T18:20"), checkin(5, 1, "2023-01-01T00:00")],  # a late copy, and a row a year late
        [checkin(6, 1, "2024-03-01T18:29")],
    ]
    redone, seen = [], {}
    for number, batch in enumerate(batches):
        live.feed(batch)
        seen.update({r["id"]: r for r in batch if "check_in_time" in r})
        local = [(r["gym_id"], r["check_in_time"] + (KATHMANDU if r["gym_id"] == 1 else GUAYAQUIL)) for r in seen.values()]
        want = Counter((gym, time.date(), time.hour) for gym, time in local)
        counts = lambda: {(r.gym_id, r.local_date, r.hour): r.checkins for r in streams.attendance_counts_result(t, live.out).collect()}
        assert counts() == want
        if number != 2:  # the third batch waits for the fourth
            redone.append(streams.fold_attendance_counts(spark, live.out))
            assert counts() == want
    assert redone == [{"2024-03-01", "2024-03-02"}, {"2024-03-05"}, {"2023-01-01", "2024-03-01"}]
    assert streams.fold_attendance_counts(spark, live.out) == set()


def test_a_result_reads_rows_of_changed_dates_only(spark):
    live = Live(spark, "attendance", streams.start_attendance_counts)
    live.feed([checkin(i, 1, f"2024-03-{1 + i % 9:02d}T10:00") for i in range(40)])
    streams.fold_attendance_counts(spark, live.out)
    live.feed([checkin(100, 1, "2024-03-04T11:00")])
    files = totals.current(spark, streams.CHECKINS, live.out).inputFiles()
    assert not [f for f in files if "/batch_id=0/" in f]
    assert {f.split("day=")[1][:10] for f in files if "/rows-" in f} == {"2024-03-04"}
    assert len({f.split("day=")[1][:10] for f in files if "/totals-" in f}) == 8


def test_a_void_after_the_fold_takes_the_payment_off_its_date(spark):
    t = tables(spark, gyms=GYMS)
    live = Live(spark, "payments", streams.start_daily_revenue)
    pay = lambda i, when, status: {"id": i, "gym_id": 2, "created_at": at(when), "status": status, "amount": Decimal("10.50")}
    result = lambda: {(r.gym_id, str(r.local_date)): r.total for r in streams.daily_revenue_result(t, live.out).collect()}
    live.feed([pay(1, "2024-03-02T04:00", "pagado"), pay(2, "2024-03-02T06:00", "pagado"), pay(3, "2024-03-03T12:00", "pagado")])
    streams.fold_daily_revenue(spark, live.out)
    assert result() == {(2, "2024-03-01"): Decimal("10.50"), (2, "2024-03-02"): Decimal("10.50"), (2, "2024-03-03"): Decimal("10.50")}
    live.feed([pay(3, "2024-03-03T12:00", "anulado"), pay(2, "2024-03-02T06:00", "pagado")])
    want = {(2, "2024-03-01"): Decimal("10.50"), (2, "2024-03-02"): Decimal("10.50")}
    assert result() == want
    streams.fold_daily_revenue(spark, live.out)
    live.feed([pay(3, "2024-03-03T12:00", "pagado")])  # the first state again: the void stays
    assert result() == want
    streams.fold_daily_revenue(spark, live.out)
    assert result() == want
