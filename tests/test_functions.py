"""Test column expressions on edge cases, with ANSI mode on and off. The malformed strings are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gameshelf.functions import feed, listing, lists, parsing, ratings
from tests.compare import settings

MAX_LONG = 2**63 - 1


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    def assert_cases(function, data_type, cases):
        values = (list(value) if isinstance(value, tuple) else value for value in cases)
        input_col = F.explode(
            F.array(*(F.lit(value).cast(data_type) for value in values))
        )
        results = (
            spark.range(1)
            .select(input_col.alias("given"))
            .select(function(F.col("given")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parse_decimal(check):
    valid = {
        "12": 12,
        " -1.5 ": -1.5,
        "+2e3": 2000,
        "1.5E-1": 0.15,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
    }
    invalid = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "$4.99",
        "1d",
        "0x1F",
        "٣",
        None,
    ]
    invalid_whitespace = ["1 2", "1\n", "\t1"]
    check(
        parsing.parse_decimal,
        "string",
        valid | dict.fromkeys(invalid + invalid_whitespace),
    )


def test_parse_integer(check):
    cases = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.0": None,
        "1e3": None,
        "": None,
    }
    check(lambda text: parsing.parse_integer(text, "int"), "string", cases)


def test_parse_date(check):
    invalid = [
        "2021-02-29",
        "2019-1-5",
        "2020-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01 00:00:00",
        "0000-01-01",
    ]
    check(
        parsing.parse_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_whole_part_is_exact_up_to_64_bits(check):
    basic_cases = {
        "12.7": 12,
        " -3.9 ": -3,
        ".9": 0,
        "1.25e1": 12,
        "1e-999999999": 0,
        "n/a": None,
        "1e19": None,
    }
    boundary_cases = {
        f"{MAX_LONG}.9": MAX_LONG,
        f"{MAX_LONG + 1}": None,
        f"{MAX_LONG}e0": MAX_LONG,
        "9.3e18": None,
    }
    check(
        parsing.whole_part,
        "string",
        basic_cases | boundary_cases | {"0." + "9" * 30: 0},
    )


def test_has_fraction(check):
    cases = {
        "12": False,
        "12.00": False,
        "1.5e1": False,
        "1.25e1": True,
        "12." + "0" * 30 + "1": True,
        "x": None,
    }
    check(parsing.has_fraction, "string", cases)


def test_delimited_list_parsing(check):
    text = "A;;a; B c;A;"
    check(
        lists.split_list,
        "string",
        {text: ["A", "", "a", " B c", "A", ""], "": [""], None: None},
    )
    check(
        lists.lower_tokens,
        "string",
        {text: ["a", "a", " b c", "a"], "": [], "İΟΣ;É": ["İΟΣ".lower(), "é"]},
    )
    check(lists.token_set, "string", {text: ["A", "a", " B c"]})


def test_price_bands(check):
    cases = {
        -1: "0-10",
        10: "0-10",
        10.01: "10-50",
        50: "10-50",
        50.01: "50+",
        math.nan: "50+",
        None: "50+",
    }
    check(listing.price_band, "double", cases)
    check(
        lambda price: listing.price_band(price, [2.5], "none"),
        "double",
        {2.5: "0-2.5", 3: "2.5+", None: "none"},
    )


def test_owner_ranges(check):
    malformed = [
        "20-15",
        "0 - 5",
        "5",
        "1-2-3",
        "-1-2",
        "1-1234567890123",
        "1-2\n",
        "",
        None,
    ]
    check(
        listing.owner_range,
        "string",
        {"0-0": (0, 0), "09-10": (9, 10)} | dict.fromkeys(malformed),
    )


def test_playtime_clamp(check):
    check(
        listing.clamped_playtime,
        "bigint",
        {-5: 0, 7: 7, 100_000: 100_000, 100_001: 100_000, None: None},
    )


def test_review_tier_lower_bounds_are_inclusive(check):
    boundary_cases = dict(
        zip(
            [(19, 1), (4, 1), (7, 3), (2, 3), (1, 4), (1, 9)],
            ratings.TIERS,
            strict=True,
        )
    )
    cases = boundary_cases | {
        (0, 0): ratings.LOWEST_TIER,
        (MAX_LONG, MAX_LONG): ratings.TIERS[3],
    }
    check(
        lambda counts: ratings.review_tier(
            ratings.positive_share(counts[0], counts[1])
        ),
        "array<bigint>",
        cases,
    )
    check(
        lambda share: ratings.review_tier(share, unrated=None),
        "double",
        {None: None, 0.0: ratings.LOWEST_TIER},
    )


def test_is_popular_requires_rating_ratio_above_ten(check):
    cases = {
        (101, 10): True,
        (100, 10): False,
        (500, 0): False,
        (None, 1): False,
        (-22, -2): True,
    }
    check(
        lambda counts: ratings.is_popular(counts[0], counts[1]), "array<bigint>", cases
    )


def test_utc_day(check):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    check(
        feed.utc_day,
        "timestamp",
        {timestamp.isoformat(): timestamp.date() for timestamp in timestamps},
    )
