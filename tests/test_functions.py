import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from orderlens.functions import labels, numbers, times


def evaluate(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:0Z",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
    ]
    assert evaluate(spark, times.parse_time, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_month_after_rolls_over_to_next_year(spark):
    assert evaluate(spark, times.month_after, ["2023-12", "2024-01"], "string") == [
        "2024-01",
        "2024-02",
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randrange(-10_000, 1_000_000)) / 100 for _ in range(5000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts] + [(None,)], "amount double"
    )
    assert df.repartition(partitions).agg(numbers.money_sum("amount")).first()[
        0
    ] == float(sum(amounts))


def test_money_sum_handles_all_null_input_and_large_amounts(spark):
    assert evaluate(spark, numbers.money_sum, [None], "double") == [None]
    assert evaluate(spark, numbers.money_sum, [1e40, 1e40, 0.01], "double") == [
        pytest.approx(2e40)
    ]


@pytest.mark.parametrize("amount", [1 / 3, 4e-10, 1e300, 0.57, -123456789.01])
def test_money_sum_does_not_round(spark, amount):
    assert evaluate(spark, numbers.money_sum, [amount], "double") == [amount]


@pytest.mark.parametrize(
    ("time_format", "text", "time", "near_misses"),
    [
        (
            "yyyy-MM-dd'T'HH:mm:ss",
            "2024-03-10T02:30:07",
            (2024, 3, 10, 2, 30, 7),
            ["2024-03-10t02:30:07"],
        ),
        (
            "yyyyMMdd HH:mm:ss.SSS",
            "99990105 10:00:00.250",
            (9999, 1, 5, 10, 0, 0, 250_000),
            ["20240105 10:00:00.2"],
        ),
        (
            "dd/MM/yyyy HH:mm",
            "10/10/1582 14:05",
            (1582, 10, 10, 14, 5),
            ["30/02/2023 14:05", "01/01/0000 00:00"],
        ),
    ],
)
def test_parse_time_is_strict_with_custom_format(
    spark, time_format, text, time, near_misses
):
    invalid = [*near_misses, f" {text}", f"{text}0", "2024-01-05 10:00:00", "", None]
    parsed = evaluate(
        spark,
        lambda value: times.parse_time(value, time_format),
        [text, *invalid],
        "string",
    )
    assert parsed == [datetime(*time)] + [None] * len(invalid)


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [1.005, -1.005, 0.004, 19.99, None]
    assert evaluate(spark, numbers.to_cents, amounts, "double") == [
        101,
        -101,
        0,
        1999,
        None,
    ]


def test_labels_use_thousands_separators_and_round_half_to_even(spark):
    amounts = evaluate(
        spark,
        lambda value: labels.format_currency(value, 0),
        [1234567.5, 2.5, None],
        "double",
    )
    assert amounts == ["R$1,234,568", "R$2", None]
    shares = evaluate(
        spark,
        lambda value: labels.format_count_with_percent(lit(1234), value),
        [2.25, None],
        "double",
    )
    assert shares == ["1,234 (2.2%)", None]


def test_haversine_km_matches_known_distances(spark):
    origin = struct(lit(0.0).alias("lat"), lit(0.0).alias("lng"))
    destinations = [(0.0, 0.0), (90.0, 0.0), (0.0, 180.0), None]
    km = evaluate(
        spark,
        lambda dest: numbers.haversine_km(origin, dest),
        destinations,
        "struct<lat double, lng double>",
    )
    assert km == [
        0,
        pytest.approx(10007.54, abs=0.01),
        pytest.approx(20015.09, abs=0.01),
        None,
    ]
