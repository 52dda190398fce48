import random
from datetime import timedelta

import pytest

from tallyhouse.clock import AS_OF
from tallyhouse.operators.rate_limit import apply_daily_limit
from tests.support import make_df, collect_tuples


@pytest.mark.parametrize(
    "capacity", [20, 170, 10_000], ids=["crowded days", "several spans", "one pass"]
)
def test_daily_limit_matches_sequential_reference(spark, capacity):
    rng = random.Random(1)
    prior_usage = [
        ("hot", f"old-{hours}", AS_OF - timedelta(hours=hours))
        for hours in (1, 1.5, 20)
    ]
    attempts = [
        (
            rng.choice(["hot"] * 6 + ["a", "b"]),
            f"{i:03d}",
            AS_OF + timedelta(hours=rng.randrange(72)),
            rng.choice([3, 3, 8]),
            rng.random() < 0.8,
        )
        for i in range(400)
    ]

    usage, expected = list(prior_usage), []
    for key, attempt_id, time, allowance, consumes in sorted(
        attempts, key=lambda row: (row[2], row[1])
    ):
        used = sum(
            usage_key == key and time - used_at < timedelta(days=1)
            for usage_key, _, used_at in usage
        )
        expected.append((attempt_id, used, used < allowance))
        if consumes and used < allowance:
            usage.append((key, attempt_id, time))

    decisions = apply_daily_limit(
        make_df(
            spark,
            "key string, id string, time timestamp, allowance int, consumes boolean",
            attempts,
        ),
        make_df(spark, "key string, id string, time timestamp", prior_usage),
        capacity,
    )
    assert collect_tuples(decisions, "id", "used", "allowed") == sorted(expected)
