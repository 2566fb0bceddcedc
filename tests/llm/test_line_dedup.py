"""Removal of boilerplate lines from small made-up sites."""

from __future__ import annotations

from collections import Counter

from stockroom.llm.line_dedup import drop_boilerplate


def expected(rows, share, least):
    """The same rule stated over plain lists."""
    pages = {(s, frozenset(x.strip(" \t\n\v\f\r") for x in (t or "").split("\n")) - {""}) if t is not None
             else (s, None) for s, t in rows}
    totals = Counter(s for s, _ in pages)
    counts = Counter((s, line) for s, lines in pages for line in lines or ())
    drop = {k for k, n in counts.items() if n >= least and n > share * totals[k[0]]}
    return [None if t is None else "\n".join(x for x in t.split("\n") if (s, x.strip(" \t\n\v\f\r")) not in drop)
            for s, t in rows]


def test_drops_lines_by_share_of_their_site(spark):
    rows = [("a", f"Home | About\nstory {i}\n\n  Home | About  \nend {i % 3}") for i in range(30)]
    rows += [("b", f"story {i}\nHome | About" if i == 0 else f"tale {i}") for i in range(30)]
    rows += [(None, "Terms\n" + "x" * i) for i in range(1, 9)]
    rows += [("a", None), ("a", ""), ("c", "Home | About"), ("b", "long line " * 20_000)]
    rows += [("d", "copied page\nsecond line")] * 20
    docs = spark.createDataFrame([(i, s, t, "k", 1.5) for i, (s, t) in enumerate(rows)],
                                 "doc_id int, source string, text string, site string, line_keys double")
    got = drop_boilerplate(docs, max_page_share=0.4, min_pages=5)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == expected(rows, 0.4, 5)


def test_copied_pages_count_once_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([("d", "copied page\nsecond line")] * 20, "source string, text string")
    assert {r.text for r in drop_boilerplate(docs).collect()} == {"copied page\nsecond line"}
    assert drop_boilerplate(docs.limit(0)).count() == 0
