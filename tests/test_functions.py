"""Edge case tests for the column expressions."""

from datetime import datetime
from timeit import timeit

import pytest
from pyspark.sql import functions as F

from tollbook.functions import lines, numbers, records, times


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column expression maps each dict key to its value."""

    def assert_mapping(expression, expected: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression(F.col("x"))).collect()) == expected

    return assert_mapping


def test_trunk_prefix(check):
    check(
        numbers.strip_trunk_prefix,
        {
            "89161234567": "9161234567",
            "88161234567": "8161234567",
            "8916123456": "8916123456",
            "8916123456 ": "916123456 ",
            "8916123456:::200": "8916123456:::200",
            "89161234567:::200": "9161234567:::200",
            "79161234567": "79161234567",
            "": "",
            None: None,
        },
    )
    check(numbers.dialled_number, {"8916123456:::200": "916123456:::200", "8": "8"})


def test_paying_phone(check):
    expected = {
        "5:::200": "200",
        "5:::2:7": "7",
        "5:::": None,
        "5::200": "900",
        None: "900",
    }
    check(lambda called: numbers.paying_phone(called, F.lit("900")), expected)


def test_contract_region(check):
    check(
        records.contract_region,
        {"A77001": "77", "Д😀1": "😀1", "K1": "1", "K": None, None: None},
    )


def test_endpoints(check):
    check(
        lambda log: F.struct(*records.extract_endpoints(log).values()),
        {
            "SRC|a,1 DST|b,02 SRC|c,3": ("a", "1", "b", "02"),
            "SRC|a DST|b,5": ("a DST|b", "5", "b", "5"),
            "SRC|a,x SRC|b\nc,7": ("b\nc", "7", None, None),
            " " * 100_000 + "DST|far,9": (None, None, "far", "9"),
            "src|a,1 SRC|,1 SRC|a,٣": (None,) * 4,
            None: (None,) * 4,
        },
    )


def test_parses_timestamp_from_digits(check):
    out_of_range = [
        "20230229000000",
        "20240101240000",
        "20240101000060",
        "18991231235959",
    ]
    malformed = ["2024010100000", "20240101000000\n", "+0240101000000", "", None]
    expected = {"20240229235959": datetime(2024, 2, 29, 23, 59, 59)}
    check(times.from_digits, expected | dict.fromkeys(out_of_range + malformed))


def test_time_functions_ignore_session_timezone_dst_gap(check):
    gap_time = datetime(2024, 10, 6, 2, 30, 5)
    for expression, expected in (
        (times.to_digits, "20241006023005"),
        (lambda time: times.from_digits(times.to_digits(time)), gap_time),
        (lambda time: times.from_event_time(times.to_event_time(time)), gap_time),
        (lambda time: times.plus_seconds(time, 3_600), gap_time.replace(hour=3)),
        (
            lambda time: times.seconds_between(times.at(datetime(2024, 10, 6)), time),
            9_005,
        ),
    ):
        check(expression, {gap_time: expected}, "timestamp_ntz")


def test_interval_rounding_before_unix_epoch(check):
    check(
        lambda seconds: times.floor_to(seconds, 600),
        {-1: -600, 0: 0, 601: 600},
        "bigint",
    )
    check(
        lambda seconds: times.ceil_to(seconds, 600),
        {-1: 0, 600: 600, 601: 1_200},
        "bigint",
    )


def test_line_encoding_time_is_comparable_to_decoding(spark):
    text = F.concat(F.repeat(F.col("id").cast("string"), 10**6), F.lit("я"))
    line = F.col("line")
    df = spark.range(2, numPartitions=1).select(text.alias("line"))

    def measure_seconds(expr) -> float:
        return timeit(df.select(F.length(expr)).collect, number=1)

    exprs = lines.encode_line(line), lines.decode_line(line.cast("binary"))
    encode_time, decode_time = map(
        min, zip(*([measure_seconds(expr) for expr in exprs] for _ in range(3)))
    )
    assert encode_time < 3 * decode_time
