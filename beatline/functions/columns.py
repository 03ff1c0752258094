"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: str | Column) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_end(day: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``day``.

    ``next_day`` is strictly after its argument, so stepping back one day
    first keeps a Sunday in its own week.
    """
    return F.next_day(F.date_sub(_col(day), 1), "Sun")


def sentence_case(text: str | Column) -> Column:
    """First character upper case, all others lower case; NULL stays NULL.

    Unlike ``initcap`` this does not capitalise later words.
    """
    c = _col(text)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def truncate_to_long(value: str | Column) -> Column:
    """Truncate toward zero, as an integer cast does (7.9 gives 7, -7.9 gives -7)."""
    return _col(value).cast("bigint")


def is_present_number(value: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _col(value)
    return c.isNotNull() & ~F.isnan(c)


def split_hash(seed: int, *parts: str | Column) -> Column:
    """Unsigned integer of the first 8 hex digits of md5('seed:part1:part2:...').

    Dates among the parts are written as yyyy-MM-dd. The value depends only on
    the row's key, so splits built on it do not depend on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def iso_date(day: str | Column) -> Column:
    return F.date_format(_col(day), "yyyy-MM-dd")
