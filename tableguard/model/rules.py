"""Check constraints and write-time repairs that a table can declare.

Checks use SQL three-valued logic: a row fails only when the condition is false, and passes when it is null.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from tableguard.functions.dates import CapMode, OrderMode, capped_end, ends_after
from tableguard.functions.predicates import (
    equals_any,
    in_range,
    literal,
    matches,
    one_of,
)


@dataclass(frozen=True)
class Check(ABC):
    """A named row-level constraint."""

    name: str

    @property
    @abstractmethod
    def holds(self) -> str:
        """SQL predicate that a valid row satisfies."""

    @property
    def fails(self) -> str:
        """SQL predicate that is true for an invalid row, and false or null otherwise."""
        return f"(NOT ({self.holds}))"


@dataclass(frozen=True)
class Range(Check):
    """Check that a number is within inclusive bounds."""

    column: str
    low: int
    high: int | None = None

    @property
    def holds(self) -> str:
        return in_range(self.column, self.low, self.high)


@dataclass(frozen=True)
class RangeExcluding(Check):
    """Check that a number is within inclusive bounds and is not an excluded value."""

    column: str
    low: int
    high: int
    excluded: tuple[int, ...]

    @property
    def holds(self) -> str:
        in_bounds = in_range(self.column, self.low, self.high)
        return f"{in_bounds} AND NOT {one_of(self.column, self.excluded)}"


@dataclass(frozen=True)
class Denylist(Check):
    """Check that the column values do not match any banned combination."""

    columns: tuple[str, ...]
    banned: tuple[tuple[str, ...], ...]

    @property
    def holds(self) -> str:
        return f"NOT {equals_any(self.columns, self.banned)}"


@dataclass(frozen=True)
class Pattern(Check):
    """Check that a string fully matches a regular expression."""

    column: str
    pattern: str

    @property
    def holds(self) -> str:
        return matches(self.column, self.pattern)


@dataclass(frozen=True)
class AllowedValues(Check):
    """Check that a value is in a fixed list."""

    column: str
    values: tuple[str, ...]

    @property
    def holds(self) -> str:
        return one_of(self.column, self.values)


@dataclass(frozen=True)
class DateOrder(Check):
    """Check that the end date is strictly after the start date."""

    start: str
    end: str
    mode: OrderMode = "calendar"

    @property
    def holds(self) -> str:
        return ends_after(self.start, self.end, self.mode)


@dataclass(frozen=True)
class Repair(ABC):
    """A single-column correction applied on insert but not on update."""

    column: str

    @property
    @abstractmethod
    def value(self) -> str:
        """SQL expression for the value to store."""


@dataclass(frozen=True)
class FillDefault(Repair):
    """Replace an explicit null or omitted value with the default."""

    default: int | str

    @property
    def value(self) -> str:
        return f"coalesce({self.column}, {literal(self.default)})"


@dataclass(frozen=True)
class CapDuration(Repair):
    """Set the end date to the start plus ``weeks`` when the duration exceeds the limit."""

    start: str
    weeks: int
    mode: CapMode = "week_number"

    @property
    def value(self) -> str:
        return capped_end(self.start, self.column, self.weeks, self.mode)
