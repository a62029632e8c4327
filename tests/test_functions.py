"""Tests for the parsing and cleaning column functions, using hand-written examples."""

from datetime import datetime

from pyspark.sql import functions as F

from shopmill.functions import (
    dates,
    json_text,
    keys,
    markup,
    numbers,
    rewriting,
    text,
    urls,
)
from tests.support.compare import assert_rows, parametrize_queries

INVALID_INTEGERS = [
    "7.0",
    "0x1A",
    "1e3",
    "٧",
    "+",
    "1 2",
    "9223372036854775808",
    "",
    None,
]
INVALID_NUMBERS = [
    "1,234.00",
    "12d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    ".",
    "1.2.3",
    "",
    None,
]
LOCALIZED_PRICES = ["1,234.50", "1.234,50", "1 234,5", "1'234.50"]
INVALID_STOREFRONT_HOSTS = ["a.acme.de", "acme.de.", "acme.de\n", "acme.d", "acme"]
INVALID_JSON = [
    "{} x",
    "{}]",
    "{}}",
    "1,2",
    '1,"a":2',
    "{'a':1}",
    "[1,]",
    "NaN",
    "\xa01",
    "",
    None,
]


@parametrize_queries(
    (
        text.trimmed,
        {"\t\xa0a b\u3000\n": "a b", "a\u200f": "a\u200f", "\x1fa": "\x1fa"},
    ),
    (text.trimmed, {" a\nb ": "a\nb", " 💍 ": "💍", " ": "", None: None}),
    (text.clean_text, {" a ": "a", "\xa0": "Unknown", None: "Unknown", "-": "-"}),
    (text.clean_name, {" a ": "a", "\xa0": "", None: "Unknown"}),
    (text.is_known, {"a": True, " - ": False, "": False, "--": True, None: None}),
    (text.distinct_words, {" Ring\xa0ring, RING É ": ["ring", "ring,", "É"], "": []}),
    (numbers.as_integer, {"007": 7, "\xa0+5\n": 5, "-9223372036854775808": -(2**63)}),
    (numbers.as_integer, dict.fromkeys(INVALID_INTEGERS)),
    (
        numbers.as_number,
        {"1.25e2": 125, " .5": 0.5, "-7.": -7} | dict.fromkeys(INVALID_NUMBERS),
    ),
    (numbers.as_local_number, dict.fromkeys(LOCALIZED_PRICES, 1234.5)),
    (
        numbers.as_local_number,
        {"12,500": 12500, "12.500": 12.5, "1,,2": None, "+1,5": None},
    ),
    (keys.integer_key, {" 7": 7, "guest": -1, None: -1}),
    (keys.surrogate_key, {" b ": 0x92EB5FFEE6AE2FEC - 2**64, "a": 0x0CC175B9C0F1B6A8}),
    (urls.url_host, {"HTTP://u@A.b:1/x y": "u@A.b:1", " /\t/a?b": "a"}),
    (urls.url_host, dict.fromkeys(["a.de/x", "x:///", "1x://a", None])),
    (
        urls.is_storefront,
        dict.fromkeys(["acme.de", "WWW.Acme.com.AU", "acme.local"], True),
    ),
    (urls.is_storefront, dict.fromkeys(INVALID_STOREFRONT_HOSTS, False)),
    (
        json_text.is_json,
        dict.fromkeys([' {"a":1,"a":2}\n', "null", "1e400", '"]"'], True),
    ),
    (json_text.is_json, dict.fromkeys(INVALID_JSON, False)),
    (
        json_text.json_records,
        {"{}": ["{}"], "[{}, {}]": ["{}", "{}"], "[]": [], '["{}"]': None},
    ),
    (
        markup.title_source,
        {"<title>a<b</title>": "a<b", "<title></title>": "", "<title>a": None},
    ),
    (
        rewriting.decode_entities,
        {"&amp;amp;": "&amp;", f"&#{'9' * 5000};": "\ufffd", None: None},
    ),
)
def test_text_function(spark, query, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], "text string"
    ).coalesce(1)
    assert_rows(
        input_df.select("text", query("text").alias("result")), expected.items()
    )


def test_date_functions_are_independent_of_session_time_zone(spark):
    # 02:30 on this date falls in the daylight saving gap of the test session's time zone.
    timestamp = dates.utc_literal(datetime(2024, 3, 10, 2, 30, 0, 250_000))
    result_df = spark.range(1).select(
        dates.date_key(timestamp),
        dates.iso_timestamp(timestamp),
        dates.iso_timestamp(dates.hour_start(timestamp)),
        dates.week_start(timestamp).cast("string"),
        dates.epoch_micros(timestamp),
        F.array(*dates.date_parts(timestamp)),
    )
    assert result_df.first() == (
        20240310,
        "2024-03-10T02:30:00.250000",
        "2024-03-10T02:00:00",
        "2024-03-04",
        1_710_037_800_250_000,
        [10, 1, 70, 3, 2024],
    )
