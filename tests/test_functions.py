"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from starsmith.functions import dates, money, text
from starsmith.plans.silver import COUNTRY_SPELLINGS, GENDER_CODES, GENDER_SPELLINGS
from tests.support import make_df


def assert_maps(spark, ddl, expression, cases):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0] for row in make_df(spark, ddl, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_decode_codes_ignores_case_and_spaces_but_rejects_tabs_and_full_words(spark):
    cases = {
        " f": "Female",
        "M": "Male",
        "M\t": "n/a",
        "Female": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert_maps(spark, "x string", text.decode_codes("x", GENDER_CODES), cases)


def test_map_synonyms_returns_canonical_label(spark):
    cases = {" female ": "Female", "m": "Male", " ": "n/a", "X": "n/a", None: "n/a"}
    assert_maps(spark, "x string", text.map_synonyms("x", GENDER_SPELLINGS), cases)


def test_standardize_values_preserves_unmapped_values(spark):
    cases = {
        "usa": "United States",
        " de ": "Germany",
        "  ": "n/a",
        None: "n/a",
        " Île": " Île",
    }
    assert_maps(
        spark, "x string", text.standardize_values("x", COUNTRY_SPELLINGS), cases
    )


def test_prefix_is_stripped_once_and_only_at_the_start(spark):
    cases = {
        "NASC1": "C1",
        "nasNAS1": "NAS1",
        "CNAS": "CNAS",
        " NAS1": " NAS1",
        "NAS": "",
    }
    assert_maps(spark, "x string", text.strip_prefix("x", "NAS"), cases)


def test_only_the_given_separator_is_removed(spark):
    cases = {"-K-1-": "K1", "K–1": "K–1", None: None}
    assert_maps(spark, "x string", text.remove_separator("x", "-"), cases)


def test_coalesce_known_returns_first_known_value(spark):
    cases = {("a", "b"): "a", ("n/a", "b"): "b", (None, "b"): "b", ("n/a", None): "n/a"}
    assert_maps(spark, "x string, y string", text.coalesce_known(["x", "y"]), cases)


def test_has_outer_space_checks_only_the_requested_side(spark):
    cases = {" a": True, "a ": False, "\ta": False, "": False, None: None}
    assert_maps(spark, "x string", text.has_outer_space("x", "leading"), cases)


def test_int_to_date_parses_only_valid_calendar_dates(spark):
    def parse_date(date_int):
        try:
            return date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None

    years = [1000, 1582, 1900, 2000, 2023, 2024, 9999]
    date_ints = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ]
    cases = {date_int: parse_date(date_int) for date_int in date_ints}
    cases |= dict.fromkeys(
        [None, 0, 1234, 9991231, 100000101, -2024010, -20240101, -(2**31)]
    )
    assert_maps(spark, "x int", dates.int_to_date("x"), cases)


def test_strict_int_to_date_raises_only_on_invalid_calendar_date(spark):
    strict_expr = dates.int_to_date("x", strict=True)
    assert_maps(
        spark, "x int", strict_expr, {0: None, None: None, 20240229: date(2024, 2, 29)}
    )
    with pytest.raises(DateTimeException):
        make_df(spark, "x int", [(20230231,)]).select(strict_expr).collect()


def test_only_dates_after_the_load_date_are_nulled(spark):
    load_date = date(2026, 1, 1)
    past_date = date(1816, 2, 10)
    cases = {load_date: load_date, date(2026, 1, 2): None, past_date: past_date}
    assert_maps(
        spark, "x date", dates.null_future_dates("x", datetime(2026, 1, 1)), cases
    )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    cases = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        birth_date: 0,
    }
    cases[date(2000, 2, 28)] = -1
    assert_maps(spark, "x date", dates.age_in_years(F.lit(birth_date), "x"), cases)


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(spark):
    cases = {datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2)}
    assert_maps(spark, "x timestamp_ntz", dates.hour_start("x"), cases)


def test_amount_and_unit_price_repairs_use_raw_values(spark):
    cases = {
        (20, 2, 10): [20, 10],
        (None, 2, 10): [20, 10],
        (-20, 2, 10): [20, 10],
        (25, 2, 10): [20, 10],
        (20, 2, -10): [20, 10],
        (25, 2, None): [25, 12],
        (0, 2, None): [None, 0],
        (None, 2, -10): [20, None],
        (-25, 2, -10): [20, -12],
        (50, 2, 0): [0, 25],
        (20, 0, None): [20, None],
        (20, 0, 10): [0, 10],
        (20, None, 10): [20, 10],
        (-(2**31), -1, -(2**31)): [-(2**31), 2**31],
    }
    repaired = F.array(money.repair_amount(*"aqp"), money.repair_unit_price(*"aqp"))
    assert_maps(spark, "a int, q int, p int", repaired, cases)


@pytest.mark.parametrize("allow_negative", [False, True])
def test_amount_rule(spark, allow_negative):
    cases = {
        (20, 2, 10): False,
        (21, 2, 10): True,
        (0, 0, 10): True,
        (None, 2, 10): True,
        (0, 2**16, 2**16): True,
        (-20, -2, 10): not allow_negative,
        (20, -2, -10): not allow_negative,
    }
    rule = money.violates_amount_rule(*"aqp", allow_negative=allow_negative)
    assert_maps(spark, "a int, q int, p int", rule, cases)
