"""Daily counts from made-up active spans, against counting every day of every span."""

import random
from datetime import date, timedelta
from decimal import Decimal

from subcycle.plans.revenue import WINDOW_END, WINDOW_START, daily_totals


def test_marks_give_the_counts_of_every_day(spark):
    rng = random.Random(2)
    day = lambda: rng.choice([None, date(2024, 12, 20) + timedelta(days=rng.randrange(130))])
    # One customer holds most spans; some spans are empty, reversed, open or outside the window.
    spans = [(rng.choice(["reseller"] * 5 + ["a", "b", None]), Decimal(rng.randrange(1, 5000)) / 100, day(), day()) for _ in range(60)]
    got = daily_totals(spark, spark.createDataFrame(spans, "customer_id string, amount decimal(10,2), first date, next date")).collect()
    assert len(got) == 90
    for row in got:
        held = [s for s in spans if (s[2] or WINDOW_START) <= row["day"] < (s[3] or WINDOW_END + timedelta(days=1))]
        assert row["active_subscriptions"] == len(held)
        assert row["active_customers"] == len({s[0] for s in held} - {None})
        assert row["mrr_usd"] == sum(s[1] for s in held)


def test_no_spans_give_zeros(spark):
    none = spark.createDataFrame([], "customer_id string, amount decimal(10,2), first date, next date")
    got = daily_totals(spark, none).collect()
    assert len(got) == 90 and {tuple(r)[1:] for r in got} == {(0, 0, Decimal(0))}
