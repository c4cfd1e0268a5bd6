"""Tests for parsing strings into typed values. The malformed values are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.execution import session_settings
from orderlake.functions import conversions as c
from orderlake.functions.times import (
    format_month,
    format_timestamp,
    to_utc_ntz,
    wall_clock,
)
from tests.helpers import create_df, collect_as_dict


def invalid_cases(*texts: str) -> dict:
    return dict.fromkeys([None, *texts])


CASES = {
    "id": (
        c.ID,
        {
            " 007 ": 7,
            "+5": 5,
            "-0": 0,
            "\t12\r\n": 12,
            str(-(2**63)): -(2**63),
            "0" * 999 + "1": 1,
        }
        | invalid_cases(
            "", " ", "7.0", "1e2", "1 2", "+", "7L", "\x007", "\xa07", "٣", str(2**63)
        )
        | invalid_cases("1٣1", "7\x00", "\x7f7", "0x10", "1_0"),
    ),
    "int": (c.INT, {"2147483647": 2**31 - 1} | invalid_cases("2147483648")),
    "money": (
        c.MONEY,
        {
            "5.": 5,
            ".5": Decimal("0.5"),
            "1E2": 100,
            "\v1.005\f": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "-0.004": 0,
            "99999999.994": Decimal("99999999.99"),
            "1" + "0" * 60 + "e-60": 1,
            "0e99999999999": 0,
            "1e-999999999": 0,
        }
        | invalid_cases(
            "", ".", "1e", "NaN", "1,50", "99999999.995", "1e8", "1e2147483647", "１"
        )
        | invalid_cases("1٣1", "1\x00", "1E2147483647", "1.2.3"),
    ),
    "rate": (
        c.RATE,
        {"0.9996": 1, "333e-3": Decimal("0.333")} | invalid_cases("10", "9.9995"),
    ),
    "flag": (
        c.BOOLEAN,
        {
            "tR": True,
            " ye\n": True,
            "ON": True,
            "1": True,
            "of": False,
            "FALS": False,
            "n": False,
        }
        | invalid_cases("", "o", "2", "01", "truee", "sí"),
    ),
    "bit": (
        c.BIT,
        {"2": True, "-1": True, " 00 ": False} | invalid_cases("true", "2147483648"),
    ),
    "time": (
        c.TIMESTAMP_NTZ,
        {
            " 2024-02-29\t": datetime(2024, 2, 29),
            "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
            "2024-03-01 10:00:00-03": datetime(2024, 3, 1, 10),
            "2024-03-01 10:00+05:30": datetime(2024, 3, 1, 10),
            "2024-03-01 10:00:59.9999999999Z": datetime(2024, 3, 1, 10, 0, 59, 999999),
            "0001-01-01": datetime.min,
            "1582-10-10": datetime(1582, 10, 10),
        }
        | invalid_cases(
            "", "2024", "2024-03", "2025-02-29", "0000-01-01", "2024-3-1", "31/12/2025"
        )
        | invalid_cases(
            "2024-03-01Z", "2024-03-01 10", "2024-03-01 24:00", "2024-03-01 10:00:60"
        )
        | invalid_cases(
            "2024-03-01 10:00:00.", "2024-03-01 10:00 UTC", "2024-03-01t10:00", "now"
        ),
    ),
    "trimmed": (c.TRIMMED, {None: None, "  ": "", " a\t ": "a\t", "\xa0a": "\xa0a"}),
    "lower": (c.LOWER, {" ÑANDÚ ": "ñandú"}),
    "upper": (c.UPPER, {" pyg": "PYG"}),
}


def read(spark, texts, conversion, zone="UTC") -> dict:
    df = create_df(spark, [(text,) for text in texts], "text")
    return collect_as_dict(
        df.withColumn("v", F.expr(conversion.sql("text", zone))), "text", "v"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, kind, ansi):
    conversion, expected = CASES[kind]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, expected, conversion) == expected


def test_money_conversion_matches_python_decimal_on_random_strings(spark):
    def parse_money(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if Decimal(text).copy_abs() >= Decimal("99999999.995"):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00145599..e-+ ", k=rng.randint(1, 10)))
        for _ in range(20_000)
    }
    assert read(spark, texts, c.MONEY) == {text: parse_money(text) for text in texts}


def test_timestamps_use_load_time_zone_over_input_offset_and_session_zone(spark):
    time_in_session_dst_gap = "2025-03-09 02:30:00.000001-03"
    texts = [time_in_session_dst_gap]
    assert [*read(spark, texts, c.TIMESTAMP).values()] == [
        datetime(2025, 3, 9, 2, 30, 0, 1)
    ]
    tokyo_result = read(spark, texts, c.TIMESTAMP, "Asia/Tokyo")
    assert [*tokyo_result.values()] == [datetime(2025, 3, 8, 17, 30, 0, 1)]


def test_timestamp_strings_round_trip(spark):
    texts = [
        "0001-01-01 00:00:00.000000",
        "1969-12-31 23:59:59.500000",
        "2025-03-01 00:00:00.000000",
        "2025-03-09 02:30:00.120000",
        "9999-12-31 23:59:59.999999",
    ]
    timestamps_df = create_df(spark, [(text,) for text in texts], "text").withColumn(
        "instant", F.expr(c.TIMESTAMP.sql("text"))
    )
    utc_ntz = to_utc_ntz("instant")
    formatted_df = timestamps_df.withColumns(
        {"time": format_timestamp(utc_ntz), "month": format_month(utc_ntz)}
    )
    assert collect_as_dict(formatted_df, "text", "time") == {
        text: text for text in texts
    }
    assert collect_as_dict(formatted_df, "text", "month") == {
        text: text[:7] for text in texts
    }


def test_timestamp_parameter_rejects_sql_injection():
    with pytest.raises(ValueError):
        wall_clock("2026-01-01' OR '1' = '1")
