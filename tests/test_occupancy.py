"""Entries and exits decided in rounds give what a plain loop gives."""

import random

import pytest

from turnstile.operators.occupancy import decide_occupancy

DDL = "request long, place string, person long, seat long, enters boolean, room long, was_inside boolean, once boolean, at long"


def one_by_one(rows):
    free, held, known, out = {}, {}, set(), {}
    for r in rows:
        if r[6]:
            held[r[1], r[2]] = None  # any seat
    for request, place, person, seat, enters, room, _, once, _ in sorted(rows, key=lambda r: (r[8], r[0])):
        free.setdefault(place, room)
        inside = (place, person) in held
        if enters:
            out[request] = "full" if room is not None and free[place] <= 0 else "inside" if inside or (once and (place, person) in known) else "accepted"
            if out[request] == "accepted":
                held[place, person] = seat
        else:
            mine = inside and held[place, person] in (None, seat)
            out[request] = "accepted" if mine else "absent"
            if mine:
                del held[place, person]
        if out[request] == "accepted":
            known.add((place, person))
            if room is not None:
                free[place] += -1 if enters else 1
    return out


@pytest.mark.parametrize("range_rows", [100, 50_000])
def test_same_as_a_plain_loop(spark, range_rows):
    """Crowded, roomy, unlimited and overfull places; one place has most requests and spans several ranges."""
    rng = random.Random(range_rows)
    rooms = {"hot": 6, "a": 1, "b": 0, "over": -3, "open": None, "c": 40}
    inside = {(place, person): rng.random() < 0.3 for place in rooms for person in range(25)}
    rows = []
    for i in range(500):
        place = rng.choice(["hot"] * 8 + list(rooms))
        person = rng.randrange(25)
        rows.append((i, place, person, rng.choice([person, 1, 2]), rng.random() < 0.6, rooms[place], inside[place, person], rng.random() < 0.2, rng.randrange(400)))
    got = decide_occupancy(spark.createDataFrame(rows, DDL).repartition(4), ["at", "request"], range_rows)
    assert {r.request: r.outcome for r in got.collect()} == one_by_one(rows)


def test_nobody_asks(spark):
    assert decide_occupancy(spark.createDataFrame([], DDL), ["at", "request"]).count() == 0
