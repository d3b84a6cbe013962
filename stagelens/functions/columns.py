"""Small column expressions used throughout the package.

They are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_long(text: Column, default: int | None = 0) -> Column:
    """A JSON scalar decoded as text, read as a 64-bit integer.

    Event-log numbers are decoded as text so that a value written as ``"7"``
    or ``7.9`` does not void the whole event; fractions are truncated toward
    zero.  Missing, null, zero-like or unreadable values give ``default``.
    """
    whole = F.coalesce(
        text.try_cast("bigint"),
        text.try_cast("double").try_cast("bigint"),
    )
    return whole if default is None else F.coalesce(whole, F.lit(default).cast("bigint"))


def as_flag(text: Column) -> Column:
    """A JSON boolean decoded as text; anything but ``true`` is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, or 0.0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def file_name(path: Column) -> Column:
    """The last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def last_suffix(name: Column) -> Column:
    """The text after the last dot of a file name, lower-cased ('' when there is none)."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
