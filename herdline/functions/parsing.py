"""Number parsing for text cells, and the numeric column rules of the jobs.

Every CSV cell reaches the jobs as text. A cell counts as a number only when it
matches ``NUMBER_PATTERN``; blanks, ``NaN``, infinities, locale commas and any
other text are missing (NULL). Spark's own cast would accept ``1d``, ``NaN`` or
``Infinity``, so the pattern guards it, and a value that overflows to infinity
is dropped as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional point and fraction (or point and digits),
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(cell: str | Column) -> Column:
    """DOUBLE value of a text cell, NULL unless the text is a finite number.

    ``v - v + v`` is ``v`` for finite values and NaN for an overflow to
    infinity, which ``nanvl`` then turns into NULL; the repeated ``v`` is one
    common subexpression, parsed once per row.
    """
    text = _col(cell)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.nanvl(value - value + value, F.lit(None).cast("double"))


def is_number(cell: str | Column) -> Column:
    """TRUE when the cell parses as a finite number (never NULL).

    Meant for filters on raw text: after ``where(is_number(c))`` the cell can
    be read with a plain ``try_cast`` (see ``checked_number``).
    """
    text = _col(cell)
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(_INF)), F.lit(False))


def checked_number(cell: str | Column) -> Column:
    """DOUBLE value of a cell already known to satisfy ``is_number``."""
    return _col(cell).try_cast("double")


def floor_seconds(seconds: str | Column) -> Column:
    """Whole second a fractional Unix time falls in (floor, so -0.5 gives -1)."""
    return F.floor(_col(seconds)).cast("bigint")


def truncate_to_long(value: str | Column) -> Column:
    """Truncate toward zero (7.9 gives 7, -0.5 gives 0); NULL if out of range."""
    return _col(value).try_cast("bigint")


def magnitude(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """Euclidean norm of three axes; NULL if any axis is NULL."""
    cx, cy, cz = _col(x), _col(y), _col(z)
    return F.sqrt(cx * cx + cy * cy + cz * cz)
