"""DuckDB text for the reference SQL that the tests compare queries with.

The reference SQL states what a query returns in plain SQL over the raw
tables (registered as views under their table names).  These helpers spell
out the display formats once, so each statement stays readable.
"""

from __future__ import annotations

from stockroom.functions.format import SWEDISH_MONTHS


def money(e: str) -> str:
    """DuckDB text of the money format: exact, half away from zero, '#,#00.00:-'."""
    r = f"round(CAST(({e}) AS DECIMAL(38,4)), 2)"
    cents = f"CAST(abs({r}) * 100 AS BIGINT)"
    return (
        f"CASE WHEN ({e}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END) || "
        f"(CASE WHEN {cents} < 1000 THEN '0' ELSE '' END) || "
        f"format('{{:,}}', {cents} // 100) || '.' || "
        f"lpad(CAST({cents} % 100 AS VARCHAR), 2, '0') || ':-' END"
    )


def units(e: str) -> str:
    """DuckDB text of the unit format '#,#00 st'."""
    a = f"abs(CAST(({e}) AS BIGINT))"
    return (
        f"CASE WHEN ({e}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN ({e}) < 0 THEN '-' ELSE '' END) || "
        f"(CASE WHEN {a} < 10 THEN '0' ELSE '' END) || format('{{:,}}', {a}) || ' st' END"
    )


def price4(e: str) -> str:
    return f"CAST(({e}) AS DECIMAL(18,4))"


def full_name(first: str, last: str) -> str:
    return f"coalesce({first}, '') || ' ' || coalesce({last}, '')"


def rating_display(s: str, n: str) -> str:
    """'-' without ratings, else the exact mean to one decimal, half away from zero."""
    t = f"((abs({s}) * 20 + {n}) // (2 * {n}))"
    return (
        f"CASE WHEN coalesce({n}, 0) = 0 THEN '-' ELSE "
        f"(CASE WHEN {s} < 0 AND {t} > 0 THEN '-' ELSE '' END) || "
        f"CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) END"
    )


def weight(e: str) -> str:
    return f"CASE WHEN ({e}) IS NULL THEN NULL ELSE CAST(CAST(round({e}) AS BIGINT) AS VARCHAR) || 'g' END"


def datetime_sv(e: str) -> str:
    months = ", ".join(f"'{m}'" for m in SWEDISH_MONTHS)
    return (
        f"CASE WHEN ({e}) IS NULL THEN NULL ELSE strftime({e}, '%H:%M') || ' - ' || "
        f"CAST(day({e}) AS VARCHAR) || ' ' || ([{months}])[month({e})] || ' ' || "
        f"strftime({e}, '%Y') END"
    )
