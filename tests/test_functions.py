from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tableguard.functions.dates import (
    capped_end,
    ends_after,
    sunday_week,
    truncate_to_seconds,
)
from tableguard.functions.numbers import (
    add_percent,
    exact_ratio,
    percent_label,
    apply_raise_if_below,
)
from tableguard.functions.parsing import parse_text
from tableguard.functions.predicates import literal
from tableguard.functions.text import normalize_text, swedish_sort_key, split_words
from tests.support.one_at_a_time import compute_raised_salary


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


def test_sunday_week_matches_strftime_for_forty_years(spark):
    days_df = spark.range(14975).selectExpr(
        "date_add(DATE '1990-01-01', int(id)) AS day"
    )
    assert all(
        week == int(day.strftime("%U"))
        for day, week in days_df.selectExpr("day", sunday_week("day")).collect()
    )


@pytest.mark.parametrize(
    ("start", "end", "by_week", "by_days"),
    [
        ("2017-01-01", "2017-02-05", "2017-02-05", "2017-02-05"),
        ("2017-01-01", "2017-02-11", "2017-02-11", "2017-02-05"),
        ("2017-01-07", "2017-02-12", "2017-02-11", "2017-02-11"),
        ("2017-12-01", "2018-06-01", "2018-06-01", "2018-01-05"),
        ("2017-01-01", "2016-06-01", "2017-02-05", "2016-06-01"),
    ],
)
def test_capped_end_supports_both_modes_and_is_idempotent(
    value_of, start, end, by_week, by_days
):
    for mode, expected in (("week_number", by_week), ("elapsed", by_days)):
        capped = capped_end(f"DATE '{start}'", f"DATE '{end}'", 5, mode)
        assert (
            value_of(capped)
            == value_of(capped_end(f"DATE '{start}'", capped, 5, mode))
            == date.fromisoformat(expected)
        )


@pytest.mark.parametrize(
    ("start", "end", "calendar", "day_year"),
    [
        ("2017-01-20", "2017-02-05", True, False),
        ("2017-03-05", "2017-02-20", False, True),
        ("2017-03-05", "2017-03-05", False, False),
        ("2017-12-31", "2018-01-01", True, True),
        ("2018-01-01", "2017-12-31", False, False),
    ],
)
def test_date_order(value_of, start, end, calendar, day_year):
    assert (
        value_of(ends_after(f"DATE '{start}'", f"DATE '{end}'", "calendar")) is calendar
    )
    assert (
        value_of(ends_after(f"DATE '{start}'", f"DATE '{end}'", "day_year")) is day_year
    )


@pytest.mark.parametrize(
    "moment", ["2024-03-31 02:30:15.999999", "1969-12-31 23:59:59.500000"]
)
def test_truncate_to_seconds_ignores_time_zone(value_of, moment):
    assert value_of(
        truncate_to_seconds(f"TIMESTAMP_NTZ '{moment}'")
    ) == datetime.fromisoformat(moment).replace(microsecond=0)


@pytest.mark.parametrize(
    ("total", "count", "label"),
    [
        (23, 40, "58 %"),
        (-23, 40, "-58 %"),
        (-1, 500, "0 %"),
        (200, 1, "999 %"),
        (-200, 1, "-999 %"),
        (0, 0, None),
    ],
)
def test_percent_label(value_of, total, count, label):
    assert value_of(percent_label(str(total), str(count))) == label


def test_exact_ratio_matches_decimal_arithmetic(spark):
    pairs_df = spark.range(6400).selectExpr(
        "(id % 100 - 50) * 0.01 AS total", "id DIV 100 + 1 AS n"
    )
    for total, n, mean in pairs_df.selectExpr(
        "*", exact_ratio("total", "n", 16, 6)
    ).collect():
        assert mean == (total / n).quantize(Decimal("0.000001"), ROUND_HALF_UP)


@pytest.mark.parametrize("percent", [10, -3, 127, -128])
def test_add_percent_matches_decimal_arithmetic(spark, percent):
    amounts_df = spark.sql(
        f"SELECT explode(sequence(-200, 200) || array({2**31 - 1})) AS amount"
    )
    for amount, result in amounts_df.selectExpr(
        "*", add_percent("amount", percent)
    ).collect():
        assert result == compute_raised_salary(amount, percent)


@pytest.mark.parametrize(
    ("amount", "expected"), [("12345", 13580), ("60000", 60000), ("NULL", None)]
)
def test_raise_applies_strictly_below_threshold(value_of, amount, expected):
    assert value_of(apply_raise_if_below(amount, 10, 60000)) == expected


# The malformed inputs are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "tinyint",
            {"007": 7, "+127": 127, "-128": -128},
            ["128", " 7", "7\n", "1.0", "", "-", "٧", "9" * 20],
        ),
        (
            "decimal(3,2)",
            {"-9.99": Decimal("-9.99"), "01": Decimal(1)},
            ["10", "0.125", ".5", "1.", "1e0"],
        ),
        (
            "date",
            {"2020-03-4": date(2020, 3, 4)},
            ["2023-02-29", "0999-01-01", "2020-03", "2020-03-04 10:00"],
        ),
        ("string", {"": "", " 📎 ": " 📎 "}, ["abcd", "abc "]),
    ],
)
def test_parsing_is_strict(value_of, data_type, good, bad):
    parse_exprs = ", ".join(
        parse_text(literal(text), data_type, width=3) for text in [*good, *bad]
    )
    assert value_of(f"array({parse_exprs})") == [*good.values(), *[None] * len(bad)]


def test_literal_escapes_quotes_and_backslashes(value_of):
    assert value_of(literal("o'ha\\ra\\")) == "o'ha\\ra\\"


def test_text_helpers(spark, value_of):
    assert value_of(normalize_text(literal(" ÖN\t  "))) == " ön\t"
    assert value_of(split_words(literal("Två ord,\n3 📎"))) == ["två", "ord", "3"]
    letters_df = spark.sql(
        f"SELECT * FROM explode(array('ö', 'Ä', 'z', 'Å', 'a')) ORDER BY {swedish_sort_key('col')}"
    )
    assert [letter for (letter,) in letters_df.collect()] == ["a", "z", "Å", "Ä", "ö"]
