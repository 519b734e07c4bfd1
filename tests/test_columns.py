"""Column rules: integer, double, boolean, flag, epoch and JSON member text."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobscope.functions import columns as c


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("77.0", 77), ("2.5", 3), ("-2.5", -3), ("1.69E+12", 1690000000000), (" 12 ", 12),
    ("9007199254740993", 9007199254740993), (None, None),
])
def test_integer_rule(spark, text, expected):
    assert one(spark, c.to_integer, text) == expected


@pytest.mark.parametrize("text", ["abc", "12345678901234567890"])
def test_integer_rule_fails_on_bad_text(spark, text):
    with pytest.raises(PySparkException):
        one(spark, c.to_integer, text)


def test_double_keeps_decimal_text(spark):
    assert one(spark, c.to_double, "123456.78") == 123456.78


@pytest.mark.parametrize("text,expected", [
    ("1", True), ("YES", True), ("on", True), (" t ", True),
    ("0", False), ("n", False), ("off", False), ("False", False), (None, None),
])
def test_boolean_words(spark, text, expected):
    assert one(spark, c.to_boolean, text) == expected


def test_boolean_rejects_decimal_text(spark):
    with pytest.raises(PySparkException):
        one(spark, c.to_boolean, "1.0")


@pytest.mark.parametrize("text,expected", [
    ("1.0", True), ("0.0", False), ("1", None), ("0", None), ("true", None), ("1.00", None),
])
def test_decimal_flag(spark, text, expected):
    assert one(spark, c.decimal_flag, text) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_epoch_millis_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert one(spark, c.from_epoch_millis, "1700000000123") == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
        # an epoch written in seconds by mistake is not corrected
        assert one(spark, c.from_epoch_millis, "1700000000") == dt.datetime(1970, 1, 20, 16, 13, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("doc,expected", [
    ('{"a":"00123"}', "00123"), ('{"a":7.0}', "7"), ('{"a":{"b":[1, 2]}}', '{"b":[1,2]}'),
    ('{"a":null}', None), ('{"b":1}', None),
])
def test_json_member_text(spark, doc, expected):
    assert one(spark, lambda v: c.json_text(F.parse_json(v), "a"), doc) == expected


@pytest.mark.parametrize("doc,present", [
    ('{"company_id":1}', True), ('{"company_id":null}', True), ('{"COMPANY_ID":1}', False),
    ('{"x":1}', False),
])
def test_member_presence_is_exact_and_keeps_json_null(spark, doc, present):
    assert one(spark, lambda v: c.json_member_present(F.parse_json(v), "company_id"), doc) is present


@pytest.mark.parametrize("text,expected", [
    ("NULL", None), ("null", None), ("", None), ("Null", "Null"), ("N/A", "N/A"), (" ", " "),
])
def test_null_tokens(spark, text, expected):
    assert one(spark, c.null_tokens, text) == expected


def test_collapse_and_strip_unicode_space(spark):
    assert one(spark, c.collapse_ws, "  a \t\n b ") == "a b"
    assert one(spark, c.skill_code, " engr ") == "ENGR"


def test_rounding_half_away_from_zero_on_decimals(spark):
    df = spark.createDataFrame([("1.005",), ("0.285",), ("-1.005",)], "v string")
    got = [r[0] for r in df.select(c.round_half_away(F.col("v").cast("decimal(24,6)"))).collect()]
    assert [float(x) for x in got] == [1.01, 0.29, -1.01]
