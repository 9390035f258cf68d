from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from dockledger.functions import dates, display, numbers, text


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def test_conform_code_trims_spaces_but_preserves_other_whitespace(table):
    codes_df = table(
        "code string", [" wh-n "], ["\twh-n"], ["wh-n\xa0"], ["  "], [None]
    )
    assert values(codes_df, text.conform_code("code")) == [
        "WH-N",
        "\tWH-N",
        "WH-N\xa0",
        "",
        None,
    ]


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "sound", "malformed"),
    [
        (
            text.INTEGER,
            {" 007 ": 7, "+5": 5, "-2147483648": -(2**31), "0" * 40 + "1": 1},
            ["", " ", "1,200", "12.0", "1e3", "2147483648", "5\n", "\t5", "٣", "-"],
        ),
        (
            text.PRICE,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                " 3 ": Decimal("3.00"),
            },
            [".5", "5.", "1e2", "NaN", "1,5", "9999999999.995", "on request"],
        ),
        (
            text.DATE,
            {"2024-02-29": date(2024, 2, 29), " 0001-01-01 ": date(1, 1, 1)},
            [
                "2025-02-29",
                "2024",
                "2024-1-5",
                "2024-01-05T10",
                "0000-01-01",
                "05.01.2024",
            ],
        ),
        (
            text.TIME,
            {"2024-01-10 23:59:59.25": datetime(2024, 1, 10, 23, 59, 59, 250_000)},
            ["2024", "2024-01-10T25:00:00", "noon"],
        ),
    ],
)
def test_parsers_accept_valid_and_flag_malformed_strings(table, kind, sound, malformed):
    raw_df = table("raw string", *([raw] for raw in [*sound, None, *malformed]))
    expected = [*sound.values(), None] + [None] * len(malformed)
    assert values(raw_df, kind.parse_or_null("raw")) == expected
    assert values(raw_df.filter(kind.is_malformed("raw")), "raw") == malformed


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parse_error_includes_column_and_value(table, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match='Malformed qty: "ten"'):
        values(table("qty string", ["ten"]), text.INTEGER.parse("qty"))


def test_date_keys_and_period_arithmetic(table):
    days_df = table(
        "day date",
        [date(2024, 3, 31)],
        [date(2024, 4, 1)],
        [date(2024, 12, 31)],
        [None],
    )
    assert values(days_df, dates.date_key("day")) == [
        20240331,
        20240401,
        20241231,
        None,
    ]
    assert values(days_df, dates.fiscal_year("day")) == [2024, 2025, 2025, None]
    assert values(days_df, dates.fiscal_year("day", start_month=1)) == [
        2024,
        2024,
        2024,
        None,
    ]
    assert values(days_df, dates.days_between(lit(date(2024, 4, 1)), "day")) == [
        -1,
        0,
        274,
        None,
    ]
    next_month = dates.month_number_to_key(
        dates.month_number(dates.month_key("day")) + 1
    )
    assert values(days_df, next_month) == [202404, 202405, 202501, None]


def test_percentages_round_half_up_and_are_null_for_zero_denominator(table):
    ratios_df = table(
        "part long, whole long", (23, 80), (-23, 80), (2, 3), (1, 0), (None, 4)
    )
    percentages = values(ratios_df, numbers.percent(col("part"), col("whole")))
    assert percentages == [
        Decimal("28.8"),
        Decimal("-28.8"),
        Decimal("66.7"),
        None,
        None,
    ]
    assert values(ratios_df, numbers.ratio("part", "whole")) == [
        0.2875,
        -0.2875,
        2 / 3,
        None,
        None,
    ]


def test_formats_amounts_for_display(table):
    amounts_df = table(
        "x decimal(28,2)", *([Decimal(x)] for x in ("1234567.50", "-999.5", "-0.49"))
    )
    assert values(amounts_df, display.WHOLE_NUMBER.render(col("x"))) == [
        "1,234,568",
        "-1,000",
        "0",
    ]
    assert values(amounts_df, display.PLAIN.render(col("x"))) == [
        "1234568",
        "-1000",
        "0",
    ]
    assert values(amounts_df, display.RUPEES.render(col("x"))) == [
        "₹ 1,234,568",
        "-₹ 1,000",
        "₹ 0",
    ]


def test_formats_ratios_for_display(table):
    ratios_df = table("a long, b long", (23, 80), (-1, 4), (-1, 40), (9, 1), (1, 0))

    def format_ratios(number_format: display.NumberFormat) -> list:
        return values(ratios_df, number_format.render(col("a"), col("b")))

    assert format_ratios(display.PERCENTAGE) == [
        "28.8%",
        "-25.0%",
        "-2.5%",
        "900.0%",
        None,
    ]
    assert format_ratios(display.ONE_DECIMAL) == ["0.3", "-0.3", "0.0", "9.0", None]
    assert format_ratios(display.SIGNED_ONE_DECIMAL) == [
        "+0.3",
        "-0.3",
        "0.0",
        "+9.0",
        None,
    ]
