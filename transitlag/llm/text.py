"""Words and random draws as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\u000b\f\r"


def words(text: Column) -> Column:
    """The text's maximal runs of characters other than ``SPACES``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` removed."""
    return F.translate(text, characters, "")


def uniform(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends only on ``key`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(2**52))
