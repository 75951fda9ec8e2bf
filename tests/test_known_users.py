"""The latest record known at a delivery, against a plain search."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from landkeep.plans.known_users import latest_before

T0 = datetime(2019, 1, 14, 9, tzinfo=timezone.utc)


@pytest.mark.parametrize("span_seconds", [3600, 2])
def test_deliveries_meet_the_latest_record_landed_by_then(spark, span_seconds):
    rng = random.Random(3)
    at = lambda: T0 + timedelta(seconds=rng.randint(0, 30), microseconds=rng.choice([0, 1]))
    records = [(rng.choice([7, 7, 7, 8, 9]), at(), f"f{rng.randint(0, 3)}", pos, rng.choice([None, "n"])) for pos in range(60)]
    deliveries = [(str(i % 70), at(), rng.choice([7, 7, 8, 10])) for i in range(80)]
    found = latest_before(
        spark.createDataFrame(deliveries, "message_id string, delivered_at timestamp, id int"),
        spark.createDataFrame(records, "id int, landed_at timestamp, fragment string, pos long, name string"),
        span_seconds,
    )
    expected = []
    for message, delivered, user in deliveries:
        known = [(landed, fragment, pos) for own, landed, fragment, pos, _ in records if own == user and landed <= delivered]
        expected.append((message, user, max(known)[1:] if known else None))
    got = [(r.message_id, r.id, (r.known.fragment, r.known.pos) if r.known else None) for r in found.collect()]
    assert Counter(got) == Counter(expected)
