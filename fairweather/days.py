"""Date ranges for jobs and reports."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Days:
    """An inclusive date range. A bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first day {self.first} lies after the last day {self.last}."
            )

    @classmethod
    def only(cls, day: date) -> "Days":
        """Create a range covering a single day."""
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def contains(self, day: Column) -> Column:
        """Return a predicate for ``day`` being in the range, using plain comparisons to allow predicate pushdown."""
        predicate = lit(True)
        if self.first:
            predicate &= day >= lit(self.first)
        if self.last:
            predicate &= day <= lit(self.last)
        return predicate

    def owned(
        self, stored_dates: Collection[date], in_input: Collection[date]
    ) -> set[date]:
        """Return the ``stored_dates`` that a run over this range overwrites, even if it produces no rows for them.

        A bounded range overwrites all of its dates. An open-ended range overwrites only those in the run's input.
        """
        return {
            day
            for day in stored_dates
            if day in self and (day in in_input or (self.first and self.last))
        }

    def stamp_prefixes(self) -> Iterator[str]:
        """Yield the minimal set of prefixes (at most a few dozen) matching exactly the yyyyMMdd dates in the range."""
        low = int(self.first.isoformat().replace("-", "")) if self.first else 0
        high = int(self.last.isoformat().replace("-", "")) if self.last else 10**8 - 1
        while low <= high:
            wildcard_digits = max(
                digits
                for digits in range(8)
                if low % 10**digits == 0 and low + 10**digits - 1 <= high
            )
            yield f"{low:08d}"[: 8 - wildcard_digits]
            low += 10**wildcard_digits


ALL_DAYS = Days()
