"""Parsing numeric text into float32 columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text: optional sign, ASCII digits, optional fraction, optional exponent,
# each part optional. \A and \z anchor the whole string, so a trailing newline fails.
NUMBER_PATTERN = r"\A[+-]?[0-9]*(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_float32(c: str | Column) -> Column:
    """The nearest float32 of the text when it matches NUMBER_PATTERN and is finite, else NULL.

    Texts such as ``+``, ``e5`` or the empty string match the pattern but are not numbers;
    ``1e39`` overflows to infinity. Both give NULL, so no value can fail a job later.
    """
    text = _col(c)
    return F.when(is_valid_number(text), text.try_cast("float"))


def is_valid_number(c: str | Column) -> Column:
    """True when the text parses to a finite float32 (NULL text is not valid).

    Every cell of a catalog passes here, so the pattern is tried and the text parsed only once.
    """
    text = _col(c)
    finite = F.abs(text.try_cast("float")) < F.lit(float("inf")).cast("float")
    return F.coalesce(text.rlike(NUMBER_PATTERN) & finite, F.lit(False))
