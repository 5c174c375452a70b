"""Report text: money amounts, fixed-place numbers and list literals.

Money follows the console report of the ingest and analytics jobs: the
double nearest the amount, correctly rounded to two places (so 2.675 shows
2.67), with thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(value, null_as_zero: bool = False) -> Column:
    """'1,234.50' from a numeric column, via the nearest double."""
    v = _col(value).cast("double")
    if null_as_zero:
        v = F.coalesce(v, F.lit(0.0))
    return F.format_number(v, 2)


def fixed_places(value, places: int, null_as_zero: bool = False) -> Column:
    """A decimal rendered with exactly ``places`` digits after the point, no grouping."""
    v = _col(value).cast("decimal(38,{})".format(places))
    if null_as_zero:
        v = F.coalesce(v, F.lit(0).cast("decimal(38,{})".format(places)))
    return v.cast("string")


def python_list_text(arr) -> Column:
    """An array of strings written the way Python prints a list: ['a', 'b']."""
    quoted = F.transform(_col(arr), lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
