"""Calendar month helpers for job parameters. A month is always represented by its first day."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime

MonthLike = str | date


def parse_month(value: MonthLike) -> date:
    """Return the first day of the month for a date or a YYYY-MM or YYYY-MM-DD string."""
    if isinstance(value, date):
        return date(value.year, value.month, 1)
    for date_format in ("%Y-%m", "%Y-%m-%d"):
        with suppress(ValueError):
            return parse_month(datetime.strptime(value, date_format))
    raise ValueError(f"expected a month as YYYY-MM or YYYY-MM-DD, got {value!r}")


def shift_month(month: MonthLike, offset: int) -> date:
    """Return the month ``offset`` months later, or earlier if ``offset`` is negative."""
    start = parse_month(month)
    years, month_index = divmod(start.month - 1 + offset, 12)
    return date(start.year + years, month_index + 1, 1)


def get_next_month(month: MonthLike) -> date:
    """Return the following month, which is the prediction month for a run as of ``month``."""
    return shift_month(month, 1)


def get_previous_month(month: MonthLike) -> date:
    """Return the last complete month before the given date."""
    return shift_month(month, -1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def of(cls, first: MonthLike, last: MonthLike | None = None) -> MonthRange:
        """Build a range from dates or strings. Omit ``last`` for a single month."""
        month_range = cls(parse_month(first), parse_month(last or first))
        if month_range.first > month_range.last:
            raise ValueError(f"the range ends in {last} before it starts in {first}")
        return month_range

    def shifted(self, offset: int) -> MonthRange:
        """Return a range with both bounds shifted by ``offset`` months."""
        return MonthRange(
            shift_month(self.first, offset), shift_month(self.last, offset)
        )

    def __iter__(self) -> Iterator[date]:
        month = self.first
        while month <= self.last:
            yield month
            month = get_next_month(month)
