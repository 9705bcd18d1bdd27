"""Edge-case tests for the shared column expressions. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from labtally.functions import dates, stats, text


def evaluate(spark, data_type, inputs, *columns):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}").select(
        *columns
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in df.collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2020, 2, 29, 23, 37, 59, 999999),
        datetime(2023, 10, 1),
        None,
    ]
    month_columns = (dates.month_start("x"), dates.month_end("x"), dates.month_key("x"))
    assert evaluate(spark, "timestamp_ntz", timestamps, *month_columns) == [
        (date(2020, 2, 1), date(2020, 2, 29), "202002"),
        (date(2023, 10, 1), date(2023, 10, 31), "202310"),
        (None, None, None),
    ]
    bounds = {"a": datetime(2023, 9, 30, 23), "b": datetime(2023, 10, 1, 2, 0, 0, 1)}
    df = spark.range(1).withColumns(
        {name: dates.timestamp_ntz_literal(ts) for name, ts in bounds.items()}
    )
    delays = df.select(dates.seconds_between("a", "b"), dates.seconds_between("b", "a"))
    assert delays.first() == (10800, -10801)


def test_whitespace_is_non_empty(spark):
    assert evaluate(spark, "string", [None, "", " "], text.is_non_empty("x")) == [
        False,
        False,
        True,
    ]


def test_parse_strict_integer_accepts_only_plain_ascii_integers(spark):
    cases = {"-12": -12, "007": 7} | dict.fromkeys(
        ["1234", "+1", " 1", "1\n", "١", "1.0", "-", ""]
    )
    actual = evaluate(
        spark, "string", cases, text.parse_strict_integer(F.col("x"), 3, signed=True)
    )
    assert actual == list(cases.values())


def test_parse_strict_date_accepts_only_valid_zero_padded_dates(spark):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
    } | dict.fromkeys(
        [
            "2021-02-29",
            "1900-02-29",
            "0000-01-01",
            "2020-2-3",
            "2020-02-03T00",
            "2020-02-03\n",
        ]
    )
    assert evaluate(spark, "string", cases, text.parse_strict_date(F.col("x"))) == list(
        cases.values()
    )


def test_normalize_ascii_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate(spark, "string", [" \tÉCo\u00a0 "], text.normalize_ascii("x")) == [
        "\tÉco\u00a0"
    ]


def test_wilson_limits(spark):
    limits = evaluate(
        spark, "long", [0, 81, 263], *stats.wilson_limits(F.col("x"), F.lit(263), 1.96)
    )
    assert (limits[0][0], limits[2][1]) == (0, 1)
    assert limits[1] == pytest.approx((0.2553, 0.3662), abs=5e-5)


def test_phi_is_exact_for_counts_whose_products_overflow(spark):
    n = 10**12
    contingency_tables = [[2 * n + 2, n + 1, 6 * n, 3 * n], [n, 0, 0, n], [n, n, 0, 0]]
    phi = stats.phi_coefficient(*(F.col("x")[i] for i in range(4)))
    assert evaluate(spark, "array<long>", contingency_tables, phi) == [
        0,
        pytest.approx(1),
        None,
    ]
