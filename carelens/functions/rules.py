"""Column expressions shared by the reports.

Every helper returns a built-in Spark ``Column`` so that the whole computation
stays inside Catalyst and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.config import as_date, as_timestamp

# Procedure code excluded from the core equipment set although it starts with L
# (an implanted neurostimulator electrode, not equipment).
EXCLUDED_L_CODE = "L8680"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_before(as_of, months: int) -> Column:
    """as_of's calendar date minus ``months`` months, as a date literal."""
    d = as_date(as_of)
    return F.add_months(F.lit(d), -int(months))


def order_day(order_date) -> Column:
    """Order day: the first 10 characters of the text read as yyyy-MM-dd, else NULL.

    Texts such as ``MM/dd/yyyy hh:mm AM``, empty strings or impossible calendar
    dates give NULL instead of failing the job.
    """
    c = col(order_date)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def link_key(state, number) -> Column:
    """``state + '_' + number``; NULL if either side is NULL (such keys never match)."""
    return F.concat(col(state), F.lit("_"), col(number))


def full_name(first, last) -> Column:
    """``first + ' ' + last``; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def normalize_mrn(mrn) -> Column:
    """Remove every '-' and ' ', trim and upper-case; NULL stays NULL."""
    return F.upper(F.trim(F.translate(col(mrn), "- ", "")))


def norm_name(name) -> Column:
    """Trimmed, upper-cased name used for facility and patient name comparison."""
    return F.upper(F.trim(col(name)))


def is_core_code(code) -> Column:
    """Core equipment code: starts with E, or with L and is not L8680 (case-sensitive)."""
    c = col(code)
    return c.startswith("E") | (c.startswith("L") & (c != F.lit(EXCLUDED_L_CODE)))


def is_alive(is_deceased) -> Column:
    """Living patient: the deceased flag contains 'not' in any letter case; NULL fails."""
    return F.coalesce(F.lower(col(is_deceased)).contains("not"), F.lit(False))


def pct(numerator, denominator) -> Column:
    """100 * n / d rounded half up to 2 places, as a double; NULL when d is 0 or NULL.

    Integer arithmetic keeps the rounding exact: ((20000 n + d) div (2 d)) / 100.
    Counts are non-negative, so flooring division rounds half up.
    """
    n, d = col(numerator).cast("long"), col(denominator).cast("long")
    return F.when(d > 0, ((F.lit(20000) * n + d) / (F.lit(2) * d)).cast("long") / F.lit(100.0))


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def calendar_month_diff(later, earlier) -> Column:
    """Number of calendar-month boundaries from ``earlier`` to ``later``.

    2023-02-28 to 2024-03-15 is 13, although fewer than 13 whole months pass.
    """
    a, b = col(later), col(earlier)
    return F.lit(12) * (F.year(a) - F.year(b)) + F.month(a) - F.month(b)


def first_match(value, rules: Sequence[tuple[Iterable[str], str]], default: str) -> Column:
    """First rule whose keyword is a substring of the upper-cased value wins.

    ``rules`` is an ordered list of (keywords, label). A NULL value gets ``default``.
    """
    up = F.upper(col(value))
    out = None
    for keywords, label in rules:
        cond = None
        for kw in keywords:
            c = F.coalesce(up.contains(kw.upper()), F.lit(False))
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def code_range(prefix: str, start: int, end: int, width: int = 4) -> list[str]:
    """Codes ``prefix + n`` for n in [start, end], zero padded to ``width`` digits."""
    return [f"{prefix}{n:0{width}d}" for n in range(start, end + 1)]


def in_codes(code, codes: Iterable[str]) -> Column:
    return F.coalesce(col(code).isin(list(codes)), F.lit(False))


def ts_literal(value) -> Column:
    """Zone-free timestamp literal of a datetime, date or ISO text.

    Built from text so that neither the Python process's nor the session's
    time zone can shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")
