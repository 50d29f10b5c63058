"""Row-level predicates. Null inputs follow standard SQL null semantics."""

from collections.abc import Iterable, Mapping, Sequence


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """True if none of the columns is null."""
    return all_of(f"{column} IS NOT NULL" for column in columns)


def any_null(columns: Iterable[str]) -> str:
    """True if at least one of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def in_range(value: str, low: int, high: int | None = None) -> str:
    """True if the value is within the inclusive bounds. Omit ``high`` for no upper bound."""
    return (
        f"({value} >= {low})"
        if high is None
        else f"({value} >= {low} AND {value} <= {high})"
    )


def one_of(value: str, choices: Iterable[str | int]) -> str:
    """True if the value equals one of the choices exactly."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def equals_any(
    columns: Sequence[str], combinations: Iterable[Sequence[str | int]]
) -> str:
    """True if the tuple of column values equals one of the combinations."""
    return any_of(
        all_of(
            f"{column} = {literal(value)}"
            for column, value in zip(columns, values, strict=True)
        )
        for values in combinations
    )


def matches(text: str, pattern: str) -> str:
    """True if the entire string matches the regex. Unlike with ``$``, a trailing newline is rejected."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    name_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})" if name_exprs else "''"
