"""Column expressions for names, ages, money and the Swedish display formats.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.

Money is exact: prices are doubles in storage, but every sum or product that
is shown goes through ``decimal(18,4)`` first, so results do not depend on
the order in which a distributed sum meets its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Prices are taken to 4 decimals before any arithmetic.
PRICE_DECIMAL = "decimal(18,4)"

# Lower-case Swedish month names, January to December, as the review report shows them.
SWEDISH_MONTHS = ("januari", "februari", "mars", "april", "maj", "juni", "juli",
                  "augusti", "september", "oktober", "november", "december")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First and last name joined by one space; a NULL part counts as empty."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))


def text_length(c) -> Column:
    """Length in code points, trailing spaces ignored (leading spaces count)."""
    return F.length(F.rtrim(_col(c)))


def year_diff(start, end) -> Column:
    """Calendar-year boundaries between two dates: month and day are ignored."""
    return F.year(_col(end)) - F.year(_col(start))


def age_years(date_of_birth, date_of_death, as_of) -> Column:
    """Age in calendar years up to death, or up to ``as_of`` for the living."""
    end = F.coalesce(_col(date_of_death), F.lit(as_of).cast("date"))
    return year_diff(date_of_birth, end)


def age_label(age, is_dead) -> Column:
    """``'<n> år'`` for the living, ``'<n> år (Död)'`` for the dead."""
    return F.concat(_col(age).cast("string"),
                    F.when(_col(is_dead), F.lit(" år (Död)")).otherwise(F.lit(" år")))


def price_exact(price) -> Column:
    """A stored double price as an exact decimal with 4 places."""
    return _col(price).cast(PRICE_DECIMAL)


def line_value(quantity, price) -> Column:
    """Exact quantity times price (price to 4 decimals); NULL if either is NULL."""
    return price_exact(price) * _col(quantity)


def _format_pattern(c: Column, pattern: str) -> Column:
    # Spark SQL's format_number accepts a DecimalFormat pattern as its second argument.
    return F.call_function("format_number", c, F.lit(pattern))


def format_money(value) -> Column:
    """``1234.5`` -> ``'1,234.50:-'``, ``5`` -> ``'05.00:-'``; NULL stays NULL.

    Rounds half away from zero to 2 decimals on the exact decimal value, then
    groups thousands with commas and keeps at least two integer digits.
    """
    v = _col(value).cast("decimal(38,4)")
    rounded = F.round(v, 2)
    return F.concat(_format_pattern(rounded, "#,#00.00"), F.lit(":-"))


def format_units(n) -> Column:
    """``1234`` -> ``'1,234 st'``, ``5`` -> ``'05 st'``; NULL stays NULL."""
    return F.concat(_format_pattern(_col(n).cast("long"), "#,#00"), F.lit(" st"))


def rating_tenths(rating_sum, ratings) -> Column:
    """The exact mean ``rating_sum / ratings`` in tenths, rounded half away from zero.

    Uses integer arithmetic only, so a mean such as 4.2499975 is never
    rounded twice.  NULL when there are no ratings.
    """
    s = _col(rating_sum).cast("long")
    n = _col(ratings).cast("long")
    # floor(|mean| * 10 + 1/2) = (20|s| + n) div 2n, kept in exact integers.
    a = F.abs(s) * 20 + n
    m = n * 2
    tenths_abs = ((a - a % m) / m).cast("long")
    return F.when(n > 0, F.when(s < 0, -tenths_abs).otherwise(tenths_abs))


def format_tenths(tenths) -> Column:
    """Tenths as a one-decimal string: ``43`` -> ``'4.3'``, ``-3`` -> ``'-0.3'``."""
    t = _col(tenths)
    a = F.abs(t)
    sign = F.when(t < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (a / 10).cast("long").cast("string"), F.lit("."),
                    (a % 10).cast("string"))


def format_rating(rating_sum, ratings) -> Column:
    """Display rating: ``'-'`` without ratings, else the mean to one decimal."""
    return F.coalesce(format_tenths(rating_tenths(rating_sum, ratings)), F.lit("-"))


def format_weight(grams) -> Column:
    """Whole grams, no grouping: ``1234.5`` -> ``'1235g'``; NULL stays NULL."""
    return F.concat(F.round(_col(grams), 0).cast("long").cast("string"), F.lit("g"))


def swedish_month(ts) -> Column:
    months = F.array(*[F.lit(m) for m in SWEDISH_MONTHS])
    return F.element_at(months, F.month(_col(ts)))


def format_datetime_sv(ts) -> Column:
    """``'07:05 - 3 maj 2024'``: 24-hour time, day without zero, Swedish month."""
    t = _col(ts)
    # date_format would convert a time without a zone through the session's zone.
    return F.when(t.isNotNull(), F.format_string(
        "%02d:%02d - %d %s %04d", F.hour(t), F.minute(t), F.dayofmonth(t), swedish_month(t), F.year(t)))
