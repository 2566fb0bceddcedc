"""Catalogue and stock queries against their reference SQL, plus the title-count sketch."""

from __future__ import annotations

import pytest

from stockroom import jobs
from stockroom.plans import catalogue
from tests.conftest import assert_same_rows

NAMES = ["book_stock_totals", "book_genre_lists", "book_publisher_lists", "book_rating_stats",
         "publisher_stock_summary", "genre_stock_summary", "unstocked_books", "empty_stores",
         "books_without_reviews", "namesake_authors", "lookalike_books",
         "customer_review_summary", "author_title_counts",
         "stock_value_by_city", "author_review_summary", "language_stock_summary",
         "monthly_review_trend", "rebalance_opportunities"]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck,
                     getattr(catalogue, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_query_on_odd_tables(spark, odd_dir, name):
    from tests.conftest import duck_over
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_over(odd_dir),
                     getattr(catalogue, name.upper() + "_SQL"))


def test_approx_titles_within_bounds(spark, data_dir):
    exact = {(r.first_name, r.last_name, r.date_of_birth, r.date_of_death): r.titles
             for r in jobs.titles_per_author_values(spark, data_dir).collect()}
    got = {tuple(r[:4]): r[4] for r in jobs.approx_titles_per_author(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    small = [k for k, v in exact.items() if v <= 100]
    assert all(got[k] == exact[k] for k in small)
    large = [k for k, v in exact.items() if v > 100]
    assert all(abs(got[k] - exact[k]) <= 0.15 * exact[k] for k in large)


def test_top_authors_plan_is_a_top_k(spark, data_dir):
    df = jobs.top_authors_by_stock_value(spark, data_dir, n=3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
    assert [r["rank"] for r in df.collect()] == [1, 2, 3]
