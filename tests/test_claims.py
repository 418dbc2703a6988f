"""First come, first served on two claims at once."""

import random

from turnstile.operators.claims import first_claims

DDL = "request long, one long, other string, keeps_other boolean, at long"


def test_same_as_a_plain_loop(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, *range(40)]), rng.choice([None, "hot", *"abcdefghijklmnopqrstuvwxyz"]), rng.random() < 0.7, rng.randrange(60)) for i in range(200)]
    ones, others, want = set(), set(), set()
    for request, one, other, keeps, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if one in ones or other in others:
            continue
        want.add(request)
        ones |= {one} - {None}
        others |= {other} - {None} if keeps else set()
    got = [r.request for r in first_claims(spark.createDataFrame(rows, DDL).repartition(3), ["at", "request"]).collect()]
    assert sorted(got) == sorted(want)
    assert first_claims(spark.createDataFrame([], DDL), ["at", "request"]).count() == 0
