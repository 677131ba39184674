"""Column expressions: calendar months, money arithmetic and exact ratios.

Money is computed in decimals so that totals are exact and independent of
the order of summation: amounts are rounded to cents, rates to four places,
products carry six places. Ratios are rounded half-up from the exact
quotient, using integral division, so no intermediate rounding can move a
result across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.schemas import AMOUNT, MONEY, RATE


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month of a date (or timestamp), as a date."""
    return F.trunc(F.to_date(_c(d)), "month")


def month_text(d: Column | str) -> Column:
    """The 'YYYY-MM' month of a date; NULL for a NULL date."""
    return F.date_format(_c(d), "yyyy-MM")


def parse_month(m: Column | str) -> Column:
    """'YYYY-MM' text to the first day of that month; NULL if malformed."""
    return F.try_to_date(F.concat(_c(m), F.lit("-01")), "yyyy-MM-dd")


def money(amount: Column | str) -> Column:
    """An amount rounded to cents, as decimal; NULL if it does not fit."""
    return _c(amount).try_cast(AMOUNT)


def rate4(rate: Column | str) -> Column:
    """A rate rounded to four places, as decimal."""
    return _c(rate).try_cast(RATE)


def eur_multiply(amount: Column | str, rate: Column | str) -> Column:
    """amount x rate, exact at six places; NULL if either side is NULL."""
    return (money(amount) * rate4(rate)).cast(MONEY)


def ratio_half_up(num: Column, den: Column, places: int, factor: int = 1) -> Column:
    """factor x num / den rounded half-up (away from zero) to ``places``.

    Exact: the quotient is formed by integral division of the scaled
    absolute values, so there is no rounding before the final one. NULL
    when either side is NULL or the divisor is 0. Returns decimal(38, places).
    """
    k = factor * 10**places
    n = F.abs(num).cast(MONEY)
    d = F.abs(den).cast(MONEY)
    q = F.call_function("div", n * F.lit(2 * k) + d, d * F.lit(2))
    sign = F.signum(num) * F.signum(den)
    out = (q.cast(T.DecimalType(38, 0)) * sign.cast(T.DecimalType(1, 0))) / F.lit(10**places)
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), out.cast(T.DecimalType(38, places)))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """100 x num / den, half-up to ``places``; NULL when den is 0 or NULL."""
    return ratio_half_up(num, den, places, factor=100).try_cast(T.DecimalType(10, places))


def eur_divide(amount: Column | str, rate: Column | str) -> Column:
    """amount / rate, half-up to six places; NULL if either is NULL or rate is 0."""
    return ratio_half_up(money(amount), rate4(rate), 6).cast(MONEY)


def amount_if(kind: Column | str, wanted: str, amount: Column | str) -> Column:
    """The amount when ``kind`` is exactly ``wanted``, else 0 (not NULL)."""
    return F.when(_c(kind) == F.lit(wanted), _c(amount)).otherwise(F.lit(0).cast(MONEY))


def round_money(x: Column) -> Column:
    """Half-up to cents, as decimal(38, 2)."""
    return F.round(x.cast(MONEY), 2).cast(T.DecimalType(38, 2))


def sum_or_null(x: Column | str) -> Column:
    """Sum of non-NULL terms; NULL when there is none. Money stays decimal(38,6)."""
    return F.sum(_c(x)).cast(MONEY)


def shortest_text(x: Column | str) -> Column:
    """A double as its shortest decimal text: 7.5 -> '7.5', 2.0 -> '2'."""
    c = _c(x)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast(T.LongType()).cast(T.StringType())).otherwise(c.cast(T.StringType()))
