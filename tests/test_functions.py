from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from freehold.functions import cleaning, dates, parsing
from freehold.functions.charsets import decode_leniently, decode_strictly
from freehold.functions.measures import price_per_area
from tests.rows import at, values


def apply(spark, column_fn, *inputs: list) -> list:
    column_names = [f"input_{i}" for i in range(len(inputs))]
    table = pa.table(
        {"row": range(len(inputs[0])), **dict(zip(column_names, inputs, strict=True))}
    )
    return values(
        spark.createDataFrame(table).withColumn(
            "result", column_fn(*map(col, column_names))
        ),
        "result",
        by="row",
    )


PARSING_CASES = {
    parsing.as_id: {"007": 7, " 12 ": 12, "9" * 18: int("9" * 18)}
    | dict.fromkeys(["9" * 19, "+1", "-1", "1.0", "1\n", "\t1", "٣", "", None]),
    parsing.as_integer: {"+2": 2, " -3 ": -3}
    | dict.fromkeys(["--1", "1e3", "2.", "-", None]),
    parsing.as_tinyint: {"0": 0, "-0": 0, "255": 255}
    | dict.fromkeys(["256", "-1", "65536", "two"]),
    parsing.as_smallint: {"-32768": -32768, "32767": 32767}
    | dict.fromkeys(["32768", "-32769", "1.5"]),
    parsing.as_number: {
        "5": 5.0,
        "5.": 5.0,
        " -.5 ": -0.5,
        "1.2E+06": 1.2e6,
        "1e-999": 0.0,
    }
    | dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "1f",
            "0x10",
            "1,000",
            "3%",
            ".",
            "1e",
            "1\n",
            "",
            None,
        ]
    ),
    parsing.as_positive_number: {"0.1": 0.1}
    | dict.fromkeys(["0", "-1", "1e999", "NaN"]),
    parsing.as_date: dict.fromkeys(
        ["2024-01-05", " 2024/1/5 ", "2024/01-5"], date(2024, 1, 5)
    )
    | dict.fromkeys(
        [
            "2024.01.05",
            "2024-02-30",
            "2024",
            "24-01-05",
            "0000-01-01",
            "2024-01-05 00:00",
            "",
            None,
        ]
    ),
    parsing.as_positional_date: dict.fromkeys(
        ["2024.01.05", "2024😀01\n05", "2024-01-05 00:00"], date(2024, 1, 5)
    )
    | dict.fromkeys(["2024-1-5", " 2024-01-05", "2024-02-30", "0000-01-01", "", None]),
    parsing.is_blank: {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        " ": False,
        " x ": False,
    },
    cleaning.clean_property_type: {
        " apartmnt ": "Apartment",
        "Vlla": "Villa",
        "Availble": "Apartment",
        " loft ": "loft",
    },
    cleaning.clean_status: {
        "SOLD": "Sold",
        "availble": "Available",
        "AVAILABLE": "AVAILABLE",
        None: None,
    },
    cleaning.clean_payment_method: {
        " bank transfer ": "Bank Transfer",
        "Instalment": "Installment",
        "Cash\t": "Cash\t",
    },
    cleaning.clean_flag: dict.fromkeys(["Y", "yes", "1", " true ", None], True)
    | dict.fromkeys(["N", "maybe", ""], False),
    cleaning.clean_phone: {None: "", " N/A ": "", "n/a": "n/a", " 12 ": " 12 "},
    cleaning.clean_dimension_date: {
        None: date(1900, 1, 1),
        "": None,
        "2024/01/05": date(2024, 1, 5),
    },
    cleaning.country_name: {
        "UK": "United Kingdom",
        "UAE": "UAE",
        "us": "Unknown",
        None: "Unknown",
    },
    cleaning.region: {"US": "North America", "EG": "Middle East", "FR": "Unknown"},
    cleaning.amenity_set: {
        " Spa | LIFT||lift| ": ["lift", "spa"],
        "a b": ["a b"],
        "|": [],
        None: [],
    },
    dates.week_of_year: {
        date(2021, 1, 1): 1,
        date(2021, 1, 3): 2,
        date(2023, 1, 7): 1,
        date(2024, 12, 31): 53,
    },
    dates.week_start: {
        date(2024, 3, 3): date(2024, 3, 3),
        date(2024, 3, 2): date(2024, 2, 25),
    },
    dates.date_key: {date(2024, 2, 29): 20240229, None: None},
    dates.date_of_key: {20240229: date(2024, 2, 29), 20261231: date(2026, 12, 31)},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rule", PARSING_CASES, ids=lambda rule: rule.__name__)
def test_column_function_returns_expected_values(spark, configure, rule, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = PARSING_CASES[rule]
    assert dict(zip(cases, apply(spark, rule, list(cases)), strict=True)) == cases


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        at("2024-03-01"),
        at("2024-03-01", microseconds=-1),
        at("1970-01-01", microseconds=-1),
    ]
    assert apply(spark, dates.utc_day, timestamps) == [
        date(2024, 3, 1),
        date(2024, 2, 29),
        date(1969, 12, 31),
    ]


def test_price_per_area_matches_decimal_arithmetic(spark):
    rng = Random(1)
    areas = [Decimal(rng.randint(-9999, 9999) or 1) / 10 for _ in range(3000)]
    midpoint_prices = [
        area * (rng.randint(0, 10**7) + Decimal("0.5")) / 100 for area in areas
    ]
    prices = [
        midpoint + rng.choice([0, 0, 1, -1, 7000]) * Decimal("0.0001")
        for midpoint in midpoint_prices
    ]
    expected = [
        float((price / area).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for price, area in zip(prices, areas, strict=True)
    ]
    assert (
        apply(spark, price_per_area, list(map(float, prices)), list(map(float, areas)))
        == expected
    )


def test_price_per_area_handles_edge_cases(spark):
    cases = {
        (2.01, 2.0): 1.01,
        (5.0, 0.0): 0.0,
        (5.0, None): 0.0,
        (1e300, 4.0): 2.5e299,
        (1e-300, -1e9): 0.0,
    }
    prices, areas = zip(*cases, strict=True)
    assert apply(spark, price_per_area, prices, areas) == list(cases.values())


@pytest.mark.parametrize("charset", ["utf-8", "windows-1252"])
def test_strict_decoding_matches_python(spark, charset):
    def decode_or_none(content: bytes) -> str | None:
        try:
            return content.decode(charset)
        except UnicodeDecodeError:
            return None

    contents = [bytes([65, byte]) for byte in range(256)] + [
        "é€😀�".encode(),
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"",
    ]
    assert apply(
        spark, lambda content: decode_strictly(content, lit(charset)), contents
    ) == list(map(decode_or_none, contents))


def test_lenient_decoding_replaces_invalid_bytes_and_rejects_unknown_charsets(spark):
    assert apply(
        spark, lambda content: decode_leniently(content, "UTF-8"), [b"a\xffb"]
    ) == ["a�b"]
    with pytest.raises(ValueError, match="ebcdic"):
        decode_leniently(lit(b""), "ebcdic")
