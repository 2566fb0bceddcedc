"""A plain one-request-at-a-time replay of the move rules, used to check the Spark jobs."""

from __future__ import annotations


def replay(stock_rows, store_ids, requests):
    """Apply requests in seq order; returns (status per seq, final stock, ambiguous keys)."""
    distinct = {}
    for store_id, isbn, quantity in stock_rows:
        distinct.setdefault((store_id, isbn), set()).add(quantity)
    ambiguous = {k for k, v in distinct.items() if len(v) > 1}
    stock = {k: next(iter(v)) for k, v in distinct.items() if len(v) == 1}
    by_seq = {r["seq"]: r for r in requests}
    status = {}
    for seq in sorted(by_seq):
        r = by_seq[seq]
        n, src, dst = r["quantity"], (r["from_store_id"], r["isbn"]), (r["to_store_id"], r["isbn"])
        if n is None or n < 0:
            s = "invalid_quantity"
        elif src in ambiguous or (r["to_store_id"] is not None and dst in ambiguous):
            s = "ambiguous_stock"
        elif src not in stock or stock[src] is None or stock[src] < n:
            s = "insufficient_stock"
        elif r["to_store_id"] is None or r["to_store_id"] not in store_ids:
            s = "unknown_destination"
        elif dst in stock and stock[dst] is None:
            s = "null_destination_quantity"
        else:
            s = "moved"
            if src != dst:
                if stock[src] == n:
                    del stock[src]
                else:
                    stock[src] -= n
                stock[dst] = stock.get(dst, 0) + n
        status[seq] = s
    return status, stock, ambiguous
