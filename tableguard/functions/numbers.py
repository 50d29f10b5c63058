"""Exact arithmetic for means, ratios and percentage increases.

All functions use integer or decimal division and round half away from zero. Floating-point error
would cause values such as 23 / 40 = 57.5 % to round incorrectly.
"""

PERCENT_LABEL_LIMIT = 999


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Divide and round to the nearest integer. The denominator must be non-negative; zero returns null."""
    rounding_offset = f"IF({numerator} < 0, -{denominator}, {denominator})"
    return f"((2 * {numerator} + {rounding_offset}) DIV nullif(2 * {denominator}, 0))"


def exact_ratio(total: str, count: str, precision: int, scale: int) -> str:
    """Return ``total / count`` as a ``decimal(precision, scale)``, or null if the count is zero."""
    unscaled_value = rounded_quotient(
        f"(CAST({total} AS DECIMAL(26, 2)) * {10**scale})", f"({count})"
    )
    return f"CAST({unscaled_value} * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"


def percent_label(total: str, count: str) -> str:
    """Format ``total / count`` as an integer percentage clamped to three digits, such as ``58 %``."""
    percent = rounded_quotient(f"(CAST({total} AS DECIMAL(20, 0)) * 100)", f"({count})")
    clamped = (
        f"greatest(-{PERCENT_LABEL_LIMIT}, least({PERCENT_LABEL_LIMIT}, {percent}))"
    )
    return f"IF({percent} IS NULL, NULL, concat({clamped}, ' %'))"


def add_percent(amount: str, percent: int | str) -> str:
    """Increase an integer amount by an integer percentage, rounding to the nearest bigint."""
    return rounded_quotient(f"(CAST({amount} AS BIGINT) * (100 + {percent}))", "100")


def apply_raise_if_below(amount: str, percent: int, threshold: int) -> str:
    """Increase the amount by ``percent`` only if it is strictly below ``threshold``."""
    return (
        f"IF({amount} < {threshold:d}, {add_percent(amount, f'{percent:d}')}, {amount})"
    )
