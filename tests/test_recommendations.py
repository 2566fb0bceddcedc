"""Books with common readers: reference SQL, ties and a very busy reader."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from stockroom import jobs
from stockroom.plans import recommendations
from tests.conftest import assert_same_rows, duck_over


def test_matches_reference_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_same_rows(jobs.co_reviewed_books(spark, folder), duck_over(folder), recommendations.CO_REVIEWED_BOOKS_SQL)


def test_a_busy_readers_pairs_are_counted_once_each(spark):
    # Made-up readers: reader 0 has read all 60 books, the others a few.
    r = random.Random(2)
    read = {(0, f"b{i:02}") for i in range(60)} | {(1 + r.randrange(30), f"b{r.randrange(60):02}") for _ in range(200)}
    want = Counter(p for reader in range(31) for p in combinations(sorted(b for x, b in read if x == reader), 2))
    df = spark.createDataFrame(sorted(read), "reader long, isbn string")
    for block in (7, 1_000):
        assert {(x.a, x.b): x.common_readers for x in recommendations.common_readers(df, block).collect()} == want


def test_ties_go_by_isbn_and_ten_are_kept(spark):
    # Made-up rows: one customer reviewed fourteen books, twice each.
    books = [f"97800000000{i:02}" for i in range(14)]
    tables = {"books": spark.createDataFrame([(b,) for b in books], "isbn13 string"),
              "customers": spark.createDataFrame([(5,)], "id long"),
              "reviews": spark.createDataFrame([(i, 5) for i in range(28)] + [(90, None), (91, 77)], "id long, customer_id long"),
              "book_reviews": spark.createDataFrame([(books[i % 14], i) for i in range(28)] + [(books[0], 90), (books[0], 91)],
                                                    "isbn string, review_id long")}
    got = recommendations.co_reviewed_books(tables).where(f"isbn13 = '{books[3]}'").orderBy("place").collect()
    assert [tuple(r)[1:] for r in got] == [(i + 1, b, 1) for i, b in enumerate([b for b in books if b != books[3]][:10])]
