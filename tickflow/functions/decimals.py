"""Exact decimal arithmetic on price columns.

Spark's decimal division keeps a bounded number of places and rounds once
there, so a later ``round`` would round twice. These helpers divide with an
exact integer quotient and remainder instead, then round half away from zero
once, which is what a price table with decimal(18,8) columns promises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import PRICE_SQL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text, out_type: str = PRICE_SQL) -> Column:
    """Exact value of a numeric text (exponent allowed), rounded half away from zero.

    NULL when the text is not a number or has more integer digits than the
    target type holds.
    """
    return _col(text).try_cast(out_type)


def _units(c: Column, scale: int) -> Column:
    """|c| as an integer count of 10**-scale (exact when c has at most ``scale`` places)."""
    return (F.abs(c) * F.lit(10 ** scale).cast("decimal({},0)".format(scale + 1))).cast("decimal(38,0)")


def ratio_half_up(num, den, places: int, out_type: str, in_scale: int = 8) -> Column:
    """num / den rounded half away from zero to ``places``, computed exactly.

    Both sides are turned into integer units of 10**-in_scale, the quotient
    is taken as an exact integer plus remainder, and rounding happens once.
    NULL when ``den`` is zero or either side is NULL.
    """
    num, den = _col(num), _col(den)
    n = _units(num, in_scale) * F.lit(10 ** places).cast("decimal({},0)".format(places + 1))
    d = F.nullif(_units(den, in_scale), F.lit(0).cast("decimal(38,0)"))
    rem = n % d
    whole = ((n - rem) / d).cast("decimal(38,0)")
    rounded = whole + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    step = F.lit("1e-{}".format(places)).cast("decimal({0},{0})".format(places)) if places else F.lit(1)
    return (signed.cast("decimal({},0)".format(37 - places)) * step).cast(out_type)


def round_half_up(value, places: int, out_type: str) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals does exactly that)."""
    return F.round(_col(value), places).cast(out_type)


def exact_mean(total, count, places: int = 8, out_type: str = PRICE_SQL) -> Column:
    """sum / count rounded half away from zero once, to ``places``."""
    return ratio_half_up(total, count, places, out_type)


def _big(n: int) -> Column:
    return F.lit(str(n)).cast("decimal(38,0)")


# Room for any signed 64-bit id once it is shifted to be non-negative.
_ID_SPAN = 2 ** 64
_ID_SHIFT = 2 ** 63


def order_key(ts, rank=None, rank_span: int = 1, id_col=None, id_desc: bool = False) -> Column:
    """One decimal(38,0) that orders like the tuple (ts, rank, id).

    Used with ``min_by``/``max_by`` so that ordered first/last picks run in a
    hash aggregate (a struct ordering key would force a sort aggregate).
    ``rank`` is a small non-negative int below ``rank_span``; ``id_desc`` makes
    a smaller id order later, so ``max_by`` picks the smallest id on ties.
    """
    key = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    if rank is not None:
        key = key * F.lit(rank_span) + _col(rank).cast("decimal(38,0)")
    if id_col is not None:
        shifted = _col(id_col).cast("decimal(38,0)") + _big(_ID_SHIFT)
        if id_desc:
            shifted = _big(_ID_SPAN - 1) - shifted
        key = key * _big(_ID_SPAN) + shifted
    return key.cast("decimal(38,0)")
