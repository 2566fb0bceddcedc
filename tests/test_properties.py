"""Properties of the batch of moves on generated stock and request logs.

Stock rows and requests are drawn over a handful of stores and ISBNs so that
keys collide: repeated rows, ambiguous keys, NULL and negative quantities,
unknown or NULL destinations, moves to the same store and redelivered
requests all occur.  The batch must equal a one-by-one replay and conserve
copies per ISBN.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from stockroom.operators import transfers
from stockroom.sources import schema as S
from tests.move_replay import replay

STORES = [1, 2, 3, 4]
ISBNS = ["9780000000002", "9780000000019", "978000000002"]  # the last one is cut short

quantity = st.one_of(st.none(), st.integers(-2, 12))
stock_rows = st.lists(st.tuples(st.sampled_from(STORES), st.sampled_from(ISBNS), quantity),
                      max_size=14)
request = st.tuples(st.sampled_from(STORES), st.one_of(st.none(), st.sampled_from(STORES + [9])),
                    st.sampled_from(ISBNS), quantity)
requests = st.lists(request, max_size=25)
redelivered = st.lists(st.integers(0, 24), max_size=4)


def _frames(spark, stock, reqs, repeats):
    ts = dt.datetime(2026, 1, 1)
    rows = [(i + 1, ts + dt.timedelta(minutes=i), src, dst, isbn, n)
            for i, (src, dst, isbn, n) in enumerate(reqs)]
    rows += [rows[i] for i in repeats if i < len(rows)]
    stores = spark.createDataFrame([(s, f"S{s}", "x", None, None) for s in STORES], S.STORES.schema)
    return (spark.createDataFrame(stock, S.STORES_INVENTORY.schema),
            spark.createDataFrame(rows, S.MOVE_REQUESTS.schema), stores, rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stock=stock_rows, reqs=requests, repeats=redelivered)
def test_batch_equals_replay_and_conserves_copies(spark, stock, reqs, repeats):
    stock_df, req_df, stores_df, rows = _frames(spark, stock, reqs, repeats)
    out = transfers.move_fold(stock_df, req_df, stores_df, partitions=3).collect()
    cols = [c for c in S.MOVE_REQUESTS.columns]
    status, want_stock, ambiguous = replay(stock, set(STORES), [dict(zip(cols, r)) for r in rows])

    got_status = {r["seq"]: r["status"] for r in out if r["kind"] == "outcome"}
    got_stock = {(r["store_id"], r["isbn"]): r["quantity"] for r in out if r["kind"] == "stock"}
    got_quarantine = {(r["store_id"], r["isbn"]) for r in out if r["kind"] == "quarantine"}
    assert got_status == status
    assert got_stock == want_stock
    assert got_quarantine == ambiguous

    # Copies per ISBN are conserved over the unambiguous keys (NULL quantities hold none).
    before: dict = {}
    for (store, isbn, q) in {r for r in stock if (r[0], r[1]) not in ambiguous}:
        before[isbn] = before.get(isbn, 0) + (q or 0)
    after: dict = {}
    for (store, isbn), q in got_stock.items():
        after[isbn] = after.get(isbn, 0) + (q or 0)
    assert {k: v for k, v in before.items() if v} == {k: v for k, v in after.items() if v}
