"""Coaching content, coaches and their rights on small hand-built tables."""

import datetime as dt

from tests.tiny import tables
from turnstile.operators import content, staff

D = dt.date
GYMS = [{"id": 1, "slug": "a", "name": "a", "is_active": True}, {"id": 2, "slug": "b", "name": "b", "is_active": None}]


def at(hour):
    return dt.datetime(2024, 12, 31, hour, tzinfo=dt.timezone.utc)


def wod(id, by, day=D(2025, 1, 1), gym=1, created=None, pending=True, **texts):
    return {"id": id, "gym_id": gym, "wod_date": day, "created_by": by, "created_at": created, "is_pending": pending, **texts}


def coach(id, user, head, active=True, gym=1):
    return {"id": id, "gym_id": gym, "user_id": user, "name": f"coach {id}", "is_head_coach": head, "is_active": active}


def test_calendar_shows_published_workouts_of_the_month(spark):
    t = tables(spark, users=[{"id": 5, "cedula": "5", "name": "Coach"}], wods=[
        wod(1, 5, D(2024, 11, 30), pending=False), wod(2, 5, D(2024, 12, 1), pending=None),
        wod(3, None, D(2024, 12, 31), pending=False), wod(4, 5, D(2024, 12, 5))])
    assert {r.wod_id: r.created_by_name for r in content.workout_calendar(t, 2024, 12).collect()} == {2: "Coach", 3: None}


def test_publishing_keeps_authors_and_changes_nothing_on_a_rerun(spark):
    t = tables(spark, gyms=GYMS, users=[{"id": 9, "cedula": "9", "name": "x", "is_super_admin": True}],
               user_gym_roles=[{"id": 1, "user_id": 7, "gym_id": 1, "role": "admin", "is_active": True}],
               instructors=[coach(1, 5, True), coach(2, 6, False), coach(3, 4, True, active=None)],
               wods=[wod(1, 3, D(2025, 1, 1), pending=False, title="old", notes="old", created=at(1)),
                     wod(2, 5, D(2025, 1, 1), title="new", created=at(2)),
                     wod(3, 7, D(2025, 1, 2), title="second", created=at(3), difficulty=""),
                     wod(4, 9, D(2025, 1, 2), title="first", created=None),
                     wod(5, 6, created=at(4)), wod(6, 4, created=at(4)), wod(7, 7, None), wod(8, 9, gym=2)])
    out = content.publish_workouts(t)
    got = {r.wod_date: r for r in out["published"].collect()}
    assert (got[D(2025, 1, 1)].title, got[D(2025, 1, 1)].notes, got[D(2025, 1, 1)].created_by, got[D(2025, 1, 1)].is_new) == (
        "new", None, 3, False)
    assert (got[D(2025, 1, 2)].title, got[D(2025, 1, 2)].difficulty, got[D(2025, 1, 2)].created_by, got[D(2025, 1, 2)].is_new) == (
        "second", "rx", 9, True)
    assert {r.id: r.reason for r in out["refused"].collect()} == {5: "no_right", 6: "no_right", 7: "no_date", 8: "gym_closed"}
    after = {r.id: (r.title, r.created_by, r.is_pending) for r in out["wods"].collect()}
    assert after == {1: ("new", 3, False), 4: ("second", 9, False)}
    again = content.publish_workouts(t.with_table("wods", out["wods"]))
    assert again["published"].count() == 0 and again["refused"].count() == 0
    assert sorted(again["wods"].collect()) == sorted(out["wods"].collect())


def test_coach_roster_takes_cedula_and_flags_from_the_account(spark):
    t = tables(spark, gyms=GYMS, users=[{"id": 5, "cedula": "0102", "name": "x"}],
               instructors=[coach(1, 5, True), coach(2, None, False, active=False)],
               user_gym_roles=[{"id": 1, "user_id": 5, "gym_id": 1, "role": "user", "is_active": True}],
               schedules=[{"id": i, "gym_id": 1, "session_id": 1, "instructor_id": 1, "day_of_week": 1, "start_time": 0,
                           "end_time": 1, "is_active": i < 3} for i in (1, 2, 3)],
               memberships=[{"id": 1, "user_id": 5, "gym_id": 1, "membership_type_id": 1, "start_date": D(2024, 1, 1),
                             "end_date": D(2025, 6, 1), "status": "active"}])
    got = {r.instructor_id: tuple(r)[2:] for r in staff.instructor_roster(t, "2025-01-01").collect()}
    assert got == {1: ("coach 1", "0102", True, True, 2, True, True), 2: ("coach 2", None, False, False, 0, False, False)}


def test_areas_follow_roles_head_coaches_and_platform_rights(spark):
    users = [{"id": i, "cedula": str(i), "name": "x", "is_active": i != 6, "is_super_admin": i == 4} for i in range(1, 7)]
    roles = [{"id": i, "user_id": i, "gym_id": 1, "role": role, "is_active": True}
             for i, role in ((1, "admin"), (2, "instructor"), (3, "user"), (5, "instructor"), (6, "admin"))]
    t = tables(spark, gyms=GYMS, users=users, user_gym_roles=roles, instructors=[coach(1, 2, True), coach(2, 5, False)])
    got = {(r.user_id, r.gym_id): {a for a in staff.AREAS if r[f"can_{a}"]} for r in staff.access_matrix(t).collect()}
    assert got == {
        (1, 1): set(staff.AREAS), (2, 1): {"coach", "edit_workouts", "read_workouts"}, (3, 1): {"member"},
        (4, None): set(staff.AREAS), (5, 1): {"coach", "read_workouts"}}
