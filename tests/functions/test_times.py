from datetime import UTC, datetime

from pyspark.sql.functions import col, lit

from assentry.functions import times
from assentry.functions.columns import safe_divide, rounded_ratio
from tests.awkward import INVALID_HOURS, INVALID_TIMESTAMPS
from tests.builders import table

# The second entry falls in the DST gap of the session time zone.
VALID_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]


def test_valid_timestamps_round_trip_through_epoch_seconds(spark):
    df = table(spark, [(text,) for text in VALID_TIMESTAMPS], "datetime string")
    epoch_col = times.second_number()
    for text, epoch_seconds, formatted in df.select(
        "*", epoch_col, times.format_datetime(epoch_col)
    ).collect():
        assert (
            epoch_seconds
            == datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()
        )
        assert formatted == text


def test_valid_hours_and_days_round_trip(spark):
    expected = [(text[:13].replace(" ", "-"), text[:10]) for text in VALID_TIMESTAMPS]
    df = table(spark, expected, "datehour string, day string")
    formatted_df = df.select(
        times.format_datehour(times.hour_number()), times.format_day(times.day_number())
    )
    assert list(map(tuple, formatted_df.collect())) == expected


def test_malformed_or_nonexistent_times_parse_to_null(spark):
    invalid_values = [
        *INVALID_TIMESTAMPS,
        *INVALID_HOURS,
        "2024-03-01 10:00:60",
        "2023-02-29",
        None,
    ]
    df = table(spark, [(text,) for text in invalid_values], "text string")
    parsers = (times.second_number, times.hour_number, times.day_number)
    assert (
        df.select(*(parse("text") for parse in parsers)).dropna(how="all").collect()
        == []
    )


def test_rounded_ratio_rounds_exact_quotient_half_up(spark):
    expected = {
        (41, 40): 1.03,
        (23, 40): 0.58,
        (201, 200): 1.01,
        (107, 40): 2.68,
        (0, 0): 0.0,
    }
    df = table(spark, list(expected), "views bigint, users bigint")
    actual = df.select("*", rounded_ratio(col("views"), col("users"))).collect()
    assert {(views, users): ratio for views, users, ratio in actual} == expected


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert spark.range(1).select(safe_divide(lit(3), "id")).first()[0] is None
