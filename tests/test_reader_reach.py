"""Estimates of reviewing customers against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from stockroom import jobs
from stockroom.plans.reader_reach import add_months, reader_reach
from stockroom.sources.tables import Tables


def exact(reviews: list) -> dict:
    months = defaultdict(set)
    for r in reviews:
        if r.customer_id is not None and r.date_submitted is not None:
            months[r.date_submitted.date().replace(day=1)].add(r.customer_id)
    seen, found = set(), {}
    for month in sorted(months):
        seen = seen | months[month]
        before = months.get((month - dt.timedelta(days=1)).replace(day=1), set())
        found[month] = (len(months[month]), len(months[month] & before), len(seen), len(months[month] | before))
    return found


def test_estimates_are_close(spark, test_data_root):
    folder = f"{test_data_root}/sf0.1"
    got = {r.month: r for r in jobs.monthly_reader_reach(spark, folder).collect()}
    want = exact(Tables(spark, folder)["reviews"].select("customer_id", "date_submitted").collect())
    assert set(got) == set(want)
    for month, (reviewers, returning, so_far, both) in want.items():
        assert abs(got[month].reviewers - reviewers) <= 0.05 * reviewers
        assert abs(got[month].returning - returning) <= 0.05 * both
        assert abs(got[month].reviewers_so_far - so_far) <= 0.05 * so_far


def test_a_new_month_needs_no_earlier_reviews(spark, tmp_path):
    # Made-up reviews: March has none, and April's arrive later.
    day = lambda month: dt.datetime(2024, month, 9)
    first = [(1, day(1)), (2, day(1)), (2, day(2)), (3, day(2)), (None, day(2)), (4, None)]
    table = lambda rows: spark.createDataFrame(rows, "customer_id long, date_submitted timestamp_ntz")
    path = f"{tmp_path}/sketches"
    assert [tuple(r)[1:] for r in reader_reach(add_months(spark, table(first), path)).orderBy("month").collect()] == [(2, 0, 2), (2, 1, 3)]
    later = table([(3, day(4)), (5, day(4))])
    assert [tuple(r)[1:] for r in reader_reach(add_months(spark, later, path)).orderBy("month").collect()] == [(2, 0, 2), (2, 1, 3), (2, 0, 4)]
    assert reader_reach(add_months(spark, table(first), path)).count() == 3
