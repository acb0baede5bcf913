import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import (
    MISSING_TOKENS,
    bounded_int,
    parse_date,
    parse_decimal_comma,
    trim_key,
    truncate_text,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1234,56", Decimal("1234.56")),
        ("-12,00", Decimal("-12.00")),
        ("5", Decimal("5.00")),
        ("-12,3", Decimal("-12.30")),
        ("12,345", Decimal("12.35")),
        ("-12,345", Decimal("-12.35")),
        ("1,2E+5", Decimal("120000.00")),
        (" 7,5 ", Decimal("7.50")),
        ("1.234,56", None),
        ("R$ 10,00", None),
        ("\t7,5", None),
        ("7,5\n", None),
        ("99999999999999999,99", None),
        ("ontem", None),
        (None, None),
    ],
)
def test_parse_decimal_comma(spark, text, expected):
    assert one(spark, text, parse_decimal_comma) == expected


def test_missing_tokens_are_null(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS], "s string")
    assert df.select(parse_decimal_comma("s").alias("v")).filter(F.col("v").isNotNull()).count() == 0
    assert df.select(parse_date("s").alias("v")).filter(F.col("v").isNotNull()).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-10-01", dt.date(2024, 10, 1)),
        (" 2024-10-01 ", dt.date(2024, 10, 1)),
        ("01/10/2024", dt.date(2024, 10, 1)),
        ("1/2/2024", dt.date(2024, 2, 1)),
        ("31/02/2024", None),
        ("2024/10/01", None),
        ("00/00/0000", None),
        ("ontem", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert one(spark, text, parse_date) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("4.0", "4"), ("-4.9", "-4"), ("3", "3"), (" 6 ", "6"), ("1e3", "1000"),
     ("9223372036854775807", "9223372036854775807"), ("9223372036854775808", None), ("3,0", None), ("x", None)],
)
def test_bounded_int(spark, text, expected):
    assert one(spark, text, bounded_int) == expected


def test_trim_key_keeps_tabs_and_zeros(spark):
    assert one(spark, "  01 ", trim_key) == "01"
    assert one(spark, "\t1 ", trim_key) == "\t1"


def test_truncate_text(spark):
    assert one(spark, "12345678901234567890", lambda c: truncate_text(c, 15)) == "123456789012345"


def test_strict_parsing_raises(spark):
    from pyspark.errors import PySparkException

    good = spark.createDataFrame([("5",), ("NA",), (None,)], "s string")
    assert [r[0] for r in good.select(parse_decimal_comma("s", strict=True)).collect()] == [Decimal("5.00"), None, None]
    bad = spark.createDataFrame([("1.234,56",)], "s string")
    with pytest.raises(PySparkException):
        bad.select(parse_decimal_comma("s", strict=True)).collect()
    dates = spark.createDataFrame([("01/10/2024",), ("",)], "s string")
    assert [r[0] for r in dates.select(parse_date("s", strict=True)).collect()] == [dt.date(2024, 10, 1), None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("31/02/2024",)], "s string").select(parse_date("s", strict=True)).collect()


def test_date_with_a_line_break_is_not_a_date(spark):
    assert one(spark, "2024-01-05\n", parse_date) is None
    assert one(spark, " 2024-01-05 ", parse_date) == dt.date(2024, 1, 5)


def test_accents_beyond_the_latin_blocks(spark):
    from ledgerlens.functions.text import fold_loose

    assert one(spark, "m\u1ebddico hospitalar", fold_loose) == "MEDICOHOSPITALAR"


def test_clock_hour_ignores_the_session_time_zone(spark):
    from ledgerlens.functions.periods import clock_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.sql("select timestamp_ntz '2018-11-04 00:30:05.5' as t").select(clock_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["h"] == dt.datetime(2018, 11, 4)
