"""Test that the models use all of their input. All customer and sales data is synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from starsmith.functions.text import fold
from starsmith.models import matching
from starsmith.models.demand import forecast_demand
from starsmith.plans.tables import dim_customers
from starsmith.sources.schemas import CUSTOMERS, DEMOGRAPHICS
from tests.support import (
    to_multiset,
    customer,
    make_df,
    max_partition_fraction,
    write_source,
)


def test_all_pairs_in_a_block_are_scored_on_all_field_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(matching, "TILE_PROFILES", 2)
    rng = random.Random(3)
    birthdates = [date(1990, 1, day) for day in range(1, 6)]
    people = [
        (
            rng.choice("ABC"),
            rng.choice("WXYZ"),
            rng.sample(birthdates, rng.randint(0, 2)),
        )
        for _ in range(60)
    ]
    tables = {
        CUSTOMERS: [
            customer(i, first, last) for i, (first, last, _) in enumerate(people)
        ],
        DEMOGRAPHICS: [
            (f"K{i}", day, None) for i, person in enumerate(people) for day in person[2]
        ],
    }
    source = write_source(tmp_path, tables)
    matches_df = matching.learn_customer_matches(spark, source, min_probability=0.0)
    actual = matches_df.select(
        "customer_id_a", "customer_id_b", matches_df.birthdate_match == "equal"
    )
    assert to_multiset(actual) == to_multiset(
        (i, j, same_birthdate)
        for (i, a), (j, b) in combinations(enumerate(people), 2)
        if (a[0] == b[0]) + (a[1] == b[1]) + (same_birthdate := bool({*a[2]} & {*b[2]}))
        >= 2
    )


def test_blocking_generates_all_candidate_pairs_for_sample_data(spark, small_source):
    normalized_cols = (
        fold(F.col(col).cast("string"))
        for col in [*matching.NAME_FIELDS, "birthdate", "country"]
    )
    cleaned_cols = [F.when(~value.isin("", "N/A"), value) for value in normalized_cols]
    soundex_cols = map(F.soundex, cleaned_cols[:2])
    people = (
        dim_customers(spark, small_source)
        .select("customer_id", *cleaned_cols, *soundex_cols)
        .collect()
    )
    blocks = defaultdict(set)
    for (
        customer_id,
        first,
        last,
        birthdate,
        country,
        first_soundex,
        last_soundex,
    ) in people:
        blocking_keys = [(first, birthdate), (last, birthdate), (first, last)]
        blocking_keys += [
            (first, country, last_soundex),
            (last, country, first_soundex),
        ]
        for rule_index, key in enumerate(blocking_keys):
            if None not in key:
                blocks[rule_index, key].add(customer_id)

    expected = {
        pair for block in blocks.values() for pair in combinations(sorted(block), 2)
    }
    matches_df = matching.learn_customer_matches(
        spark, small_source, min_probability=0.0
    )
    assert expected and to_multiset(
        matches_df.select("customer_id_a", "customer_id_b")
    ) == to_multiset(expected)


def test_placeholder_block_does_not_skew_partitions(no_broadcast, monkeypatch):
    monkeypatch.setattr(matching, "TILE_PROFILES", 20)
    ddl = ", ".join(
        ["customer_id long", *(f"{field} string" for field in matching.MATCH_FIELDS)]
    )
    guests = [(i, "Guest", f"No. {i}", "1900-01-01", None, None) for i in range(200)]
    profiles_df = matching.build_person_profiles(
        make_df(no_broadcast, ddl, guests), len(guests)
    )
    assert (
        max_partition_fraction(
            matching.generate_candidate_pairs(profiles_df, len(guests))
        )
        < 0.3
    )


def test_seasonality_is_learned_from_full_history(spark):
    start = date(2025, 1, 1)
    days = [start - timedelta(days_ago) for days_ago in range(1, 6 * 365 + 1)]
    history = [
        ("tents", day, 60 if day.year < 2021 and day.month == 7 else 10) for day in days
    ]
    demand_df = make_df(spark, "category string, day date, lines bigint", history)
    forecast = dict(
        forecast_demand(demand_df, start, 200).select("day", "forecast_lines").collect()
    )
    assert forecast[date(2025, 7, 15)] > 1.3 * forecast[date(2025, 3, 18)]
