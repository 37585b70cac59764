"""Numeric parsing and the three bucket rounding rules."""

from pyspark.sql import Column, functions as F

_INTEGER = r"^-?[0-9]+\z"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def integer_text(col) -> Column:
    """INT value of text made of an optional minus sign and ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.regexp_like(c, F.lit(_INTEGER)), c.try_cast("int"))


def is_integer_text(col) -> Column:
    """Whether the text is an integer that fits INT."""
    return integer_text(col).isNotNull()


def plain_decimal(col) -> Column:
    """DOUBLE value of a plain decimal (optional sign, digits, optional fraction) after
    trimming spaces; anything else (exponents, units, NaN, other scripts) gives null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(F.regexp_like(c, F.lit(_PLAIN_DECIMAL)), c.try_cast("double"))


def grid_cell(col, per_unit: int) -> Column:
    """Number of the cell that a plain decimal lies in, ``per_unit`` cells to a unit, computed
    exactly; null for other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.when(F.regexp_like(c, F.lit(_PLAIN_DECIMAL)), c.try_cast("decimal(34,24)")) * per_unit).cast("long")


def bucket(col, mode: str = "truncate", width: int = 10) -> Column:
    """Round to a multiple of ``width``.

    truncate:  (x + w/2) / w truncated toward zero, times w   (-6 -> 0,   25 -> 30)
    floor:     floor((x + w/2) / w) times w                   (-6 -> -10, 25 -> 30)
    half_even: round(x / w) with halves to even, times w      (-6 -> -10, 25 -> 20)

    A value whose bucket does not fit INT gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    half = F.lit(width // 2).cast("long")
    if mode == "truncate":
        q = ((c + half) / width).cast("long")
    elif mode == "floor":
        q = F.floor((c + half) / width)
    elif mode == "half_even":
        q = F.bround(c.cast("double") / width, 0)
    else:
        raise ValueError(f"unknown bucket mode {mode!r}")
    return (q * width).try_cast("int")
