"""Strict conversion of text to numbers: plain decimal notation only, and NULL instead of errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """The value of a decimal number, else NULL; type suffixes (``193f``), ``NaN`` and infinities are no numbers."""
    value = F.when(text.rlike(_PLAIN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def plain_integer(text: Column, typ: str) -> Column:
    """The value of an integral number (``400001.0`` included), NULL for fractions and values beyond ``typ``.

    Digits alone are converted as they are, since large numbers lose their last digits as doubles.
    """
    value = plain_number(text)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(typ)).when(value == F.floor(value), value.try_cast(typ))
