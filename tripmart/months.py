"""Calendar months, the unit in which data is ingested, validated and overwritten."""

from __future__ import annotations

import calendar
import re
from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string."""
        match = re.fullmatch(r"([1-9][0-9]{3})-(0[1-9]|1[0-2])", text)
        if match is None:
            raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @classmethod
    def from_ordinal(cls, ordinal: int) -> Month:
        return cls(ordinal // 12, ordinal % 12 + 1)

    @property
    def ordinal(self) -> int:
        """Sequential month index that is continuous across year boundaries."""
        return self.year * 12 + self.month - 1

    def days(self) -> list[date]:
        return [date(*self, day + 1) for day in range(calendar.monthrange(*self)[1])]

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def parse_year(year: int | str | None) -> int:
    """Read a four-digit year, refusing anything else."""
    if re.fullmatch(r"[1-9][0-9]{3}", str(year)) is None:
        raise ValueError(f"expected a four-digit year, got {year!r}")
    return int(year)


def month_range(first: Month, last: Month) -> list[Month]:
    """Return every month from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the range ends ({last}) before it starts ({first})")
    return [
        Month.from_ordinal(ordinal)
        for ordinal in range(first.ordinal, last.ordinal + 1)
    ]


def month_span(months: Collection[Month]) -> list[Month]:
    """Return every month from the earliest to the latest of ``months``, inclusive."""
    return month_range(min(months), max(months)) if months else []


def months_in_years(years: Iterable[int | str] | None) -> list[Month] | None:
    """Return all twelve months of each year. ``None``, which jobs treat as "all", passes through."""
    if years is None:
        return None
    distinct_years = sorted({parse_year(year) for year in years})
    return [Month(year, month) for year in distinct_years for month in range(1, 13)]
