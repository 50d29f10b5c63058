"""Table specifications: columns, size limits, unique and foreign keys, checks and repairs."""

from __future__ import annotations

from dataclasses import dataclass

from tableguard.functions.predicates import in_range
from tableguard.model.rules import Check, Repair

Key = tuple[str, ...]

_INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int"}


@dataclass(frozen=True)
class Field:
    """A column definition with an optional size limit.

    Input files use a wide ``type`` so that values over the limit can be read and reported. The limit
    is a ``width`` in code points for strings, or a number of ``bits`` for signed integers.
    ``stored_type`` widens a column whose input type could overflow after bulk updates.
    """

    name: str
    type: str
    width: int | None = None
    bits: int | None = None
    stored_type: str | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"column name {self.name!r} is not a plain identifier")
        if self.bits is not None and self.bits not in _INTEGER_TYPES:
            raise ValueError(
                f"{self.name}: bits must be one of {sorted(_INTEGER_TYPES)}"
            )

    @property
    def narrow_type(self) -> str:
        """The narrowest Spark type that can represent every value within the limit."""
        return _INTEGER_TYPES.get(self.bits, self.type)

    @property
    def measure(self) -> str:
        """SQL expression that the limit applies to: the string length or the value itself."""
        return self.name if self.width is None else f"length({self.name})"

    @property
    def over_limit(self) -> str | None:
        """SQL predicate that is true for values outside the limit, or None if the column has no limit."""
        if self.width is not None:
            return f"({self.measure} > {self.width})"
        if self.bits is not None:
            bound = 2 ** (self.bits - 1)
            return f"(NOT {in_range(self.name, -bound, bound - 1)})"
        return None


ROW_ID = Field("row_id", "bigint")


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of one table, as used by the operators.

    The first column is ``row_id``, the submission sequence number. Rows with the same ``row_id`` are
    duplicate deliveries of one submission. ``fields`` are the declared columns, which write requests
    may reference and roles may read; ``extras`` are pass-through columns. A table has a foreign key
    to each of its ``parents``, using the same column names as the parent's primary key. Every insert
    into an ``audited`` table is logged.
    """

    name: str
    fields: tuple[Field, ...]
    extras: tuple[Field, ...] = ()
    key: Key = ()
    unique: tuple[Key, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    checks: tuple[Check, ...] = ()
    repairs: tuple[Repair, ...] = ()
    audited: bool = False

    def __post_init__(self) -> None:
        referenced_cols = {*self.required, *(repair.column for repair in self.repairs)}
        referenced_cols.update(
            *self.keys.values(), *(parent.key for parent in self.parents)
        )
        if undeclared_cols := referenced_cols.difference(self.declared):
            raise ValueError(
                f"{self.name} has rules on undeclared columns: {sorted(undeclared_cols)}"
            )
        if nullable_cols := set().union(*self.unique).difference(self.not_null):
            raise ValueError(
                f"{self.name} must require its unique columns: {sorted(nullable_cols)}"
            )

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return (ROW_ID, *self.fields, *self.extras)

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of all columns, in file order."""
        return tuple(field.name for field in self.all_fields)

    @property
    def declared(self) -> tuple[str, ...]:
        """The names of the declared columns."""
        return tuple(field.name for field in self.fields)

    @property
    def not_null(self) -> tuple[str, ...]:
        """The non-nullable columns: the primary key and the required columns."""
        return (*self.key, *self.required)

    @property
    def updatable(self) -> tuple[str, ...]:
        """The columns an update can set. The primary key only identifies the row."""
        return tuple(name for name in self.declared if name not in self.key)

    @property
    def keys(self) -> dict[str, Key]:
        """The primary and unique keys, indexed by the constraint name reported in rejections."""
        primary_key = {"key": self.key} if self.key else {}
        return primary_key | {"+".join(columns): columns for columns in self.unique}

    @property
    def limited_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.all_fields if field.over_limit)

    @property
    def schema(self) -> str:
        """The schema of input files, as DDL."""
        return ", ".join(f"{field.name} {field.type}" for field in self.all_fields)

    @property
    def stored_schema(self) -> str:
        """The schema of the stored table, as DDL."""
        return ", ".join(f"{f.name} {f.stored_type or f.type}" for f in self.all_fields)

    def checks_of(self, check_type: type[Check]) -> list[Check]:
        """Return the table's checks of the given type."""
        return [check for check in self.checks if isinstance(check, check_type)]
