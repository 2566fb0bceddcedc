"""Data-quality checks: reference SQL, odd tables, hand-made dirty rows and the validated load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import quality
from stockroom.sources import schema as S
from stockroom.sources.tables import Tables
from tests.conftest import assert_same_rows, duck_over

NAMES = ["check_primary_key", "check_foreign_key", "check_not_null", "check_isbn_length",
         "check_rating_range", "check_max_length", "check_move_requests",
         "data_quality_scorecard", "check_keys_ignoring_case"]


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_reference_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck,
                     getattr(quality, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_check_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_over(odd_dir),
                     getattr(quality, name.upper() + "_SQL"))


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), S.spec(name).schema)
            for name in S.SPECS}


def test_hand_made_violations(spark):
    # Made-up rows that break each rule once.
    day = dt.date(2000, 1, 1)
    t = _tables(
        spark,
        stores=[(1, "A", "x", "123 45", None), (1, "B", "y", "S-12345", None)],
        books=[("978000000000", "T", None, 1.0, day, 1, None, None, None, None),
               ("9780000000002 ", None, None, 1.0, day, 1, None, None, None, None)],
        reviews=[(1, 9, "t", 6, None), (2, None, "t", None, None)],
        stores_inventory=[(1, "9780000000002 ", 3), (2, "978000000000", None)])
    pk = {tuple(r) for r in quality.check_primary_key(t).collect()}
    assert pk == {("stores", "1", 2)}
    fk = {tuple(r) for r in quality.check_foreign_key(t).collect()}
    assert ("reviews", "customer_id", "1", "9") in fk
    assert ("stores_inventory", "store_id", "2|978000000000", "2") in fk
    # Both stock ISBNs equal a (malformed) book key exactly, so they pass.
    assert not any(r[1] == "isbn" for r in fk)
    nn = {tuple(r) for r in quality.check_not_null(t).collect()}
    assert nn == {("books", "title", "9780000000002 "), ("reviews", "rating", "2")}
    assert {tuple(r) for r in quality.check_isbn_length(t).collect()} == {("978000000000", 12)}
    assert {tuple(r) for r in quality.check_rating_range(t).collect()} == {(1, 6)}
    ml = {tuple(r) for r in quality.check_max_length(t).collect()}
    assert ml == {("stores", "postal_code", "1", 7)}


def test_defaults_never_replace_an_explicit_null(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", 4)], S.STORES_INVENTORY.schema)
    kept = quality.apply_defaults(df, "stores_inventory").collect()
    assert [r["quantity"] for r in kept] == [None, 4]
    filled = quality.apply_defaults(df.drop("quantity"), "stores_inventory").collect()
    assert [r["quantity"] for r in filled] == [0, 0]


def test_checked_insert_writes_nothing_when_a_row_fails(spark, tmp_path):
    t = _tables(spark, stores=[(1, "A", "x", None, None)],
                books=[("9780000000001", "T", None, 1.0, dt.date(2000, 1, 1), 1, None, None,
                        None, None)])
    stored_dir = str(tmp_path / "stock")
    spark.createDataFrame([(1, "9780000000001", 2)], S.STORES_INVENTORY.schema) \
        .write.parquet(stored_dir)
    clash = spark.createDataFrame([(1, "9780000000001", 5)], S.STORES_INVENTORY.schema)
    ok, failing = quality.checked_insert(spark, clash, stored_dir, t, str(tmp_path / "b1"))
    assert (ok, failing) == (False, 1)
    assert spark.read.parquet(stored_dir).count() == 1
    new_store = _tables(spark, stores=[(1, "A", "x", None, None), (2, "B", "y", None, None)],
                        books=[("9780000000001", "T", None, 1.0, dt.date(2000, 1, 1), 1, None,
                                None, None, None)])
    fresh = spark.createDataFrame([(2, "9780000000001", 5)], S.STORES_INVENTORY.schema)
    ok, failing = quality.checked_insert(spark, fresh, stored_dir, new_store, str(tmp_path / "b2"))
    assert (ok, failing) == (True, 0)
    assert spark.read.parquet(stored_dir).count() == 2


def test_validated_load_cleans_parents_first_and_reruns_alike(spark, data_dir, tmp_path):
    out = str(tmp_path / "load")
    first = {tuple(r) for r in quality.load_bookshop_tables(spark, data_dir, out).collect()}
    again = {tuple(r) for r in quality.load_bookshop_tables(spark, data_dir, out).collect()}
    assert first == again and first
    clean = quality.load_clean_tables(spark, data_dir, out)
    # The clean tables pass every rule, references included.
    card = quality.data_quality_scorecard(clean).where(F.col("failing_rows") > 0).collect()
    assert card == []
    raw = Tables(spark, data_dir)
    assert clean["authors"].where("date_of_birth < date'1582-10-15'").count() > 0
    assert clean["books"].count() < raw["books"].count()


def test_keys_alike_but_for_case_and_trailing_spaces(spark):
    # Made-up notes: two suppliers that differ by an accent, each registered in several spellings.
    notes = ["AB-1", "ab-1", "ab-1  ", "ÅB-1", "åB-1", " AB-1", "ab-1", "CD-1", "CD-1"]
    lines = spark.createDataFrame([(i, n, None, 1, "x", 1) for i, n in enumerate(notes)], S.DELIVERIES.schema)
    assert {tuple(r)[1:] for r in quality.alike_keys(lines, "deliveries").collect()} == {("ab-1|1|x", 3, 4), ("åb-1|1|x", 2, 2)}


def test_repeated_keys_are_found_with_one_shuffle(spark):
    # Made-up customers: a repeated row, two rows that share a key, and two without one.
    names = [(1, "A"), (1, "A"), (2, "B"), (2, "C"), (None, "D"), (None, "E"), (3, "F")]
    rows = [(i, n, "X", None, "Street", None) for i, n in names]
    raw = spark.createDataFrame(rows, S.spec("customers").schema)
    flagged = quality.flag_rows(raw.repartition("id").distinct(), "customers", {})
    assert flagged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.first_name, r._fail_primary_key) for r in flagged.collect()) == [
        ("A", False), ("B", True), ("C", True), ("D", False), ("E", False), ("F", False)]
