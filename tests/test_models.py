"""The models beat their baselines on held-out data, never see that data, and cope with odd rows."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starsmith.definitions import get_definition_sql, expand_sql_references
from starsmith.models.categories import CategoryModel, predict_missing_category
from starsmith.models.demand import forecast_category_demand, forecast_demand
from starsmith.models.matching import learn_customer_matches
from starsmith.models.recommendations import recommend_products
from starsmith.models.records import evaluations
from starsmith.models.repeat_purchase import (
    RepeatPurchaseModel,
    predict_repeat_purchase,
)
from starsmith.models.segments import RFM_COLUMNS, SegmentModel, customer_segments
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    customer,
    make_df,
    make_sale,
    parallel_map,
    sql,
    write_source,
)


def read_evaluation_metrics(spark, target):
    return dict(
        evaluations(Warehouse(spark, target))
        .read()
        .select("measure", "value")
        .collect()
    )


def get_model_table(spark, target, name):
    return Warehouse(spark, target).table(MODELS, name)


def test_segments_are_tighter_than_spending_fifths_and_can_be_reused(
    spark, small_source, target
):
    segments = customer_segments(spark, small_source, target)
    columns, rows = sql(
        small_source,
        get_definition_sql("customer_rfm_scores") + " ORDER BY customer_id",
    )
    scores = np.array(rows)
    result = np.array(sorted(segments.collect()))
    assert (result[:, :4] == scores[:, :4]).all()

    points = np.log1p(result[:, 1:4].clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def distances(labels):
        return np.array(
            [((points - points[labels == k].mean(0)) ** 2).sum(1) for k in range(5)]
        )

    labels = result[:, 4]
    fifths = scores[:, columns.index("m_score")] - 1
    assert (distances(labels).argmin(axis=0) == labels).mean() >= 0.95
    assert (
        labels.choose(distances(labels)).sum()
        <= 0.8 * fifths.choose(distances(fifths)).sum()
    )

    model = SegmentModel.load(get_model_table(spark, target, "customer_segments"))
    assert to_multiset(
        segments.select("customer_id", *RFM_COLUMNS, model.segment())
    ) == to_multiset(segments)


def test_repeat_purchase_beats_the_base_rate(spark, small_source, target):
    predictions = predict_repeat_purchase(spark, small_source, target)
    outcomes = """
        SELECT customer_id, max(day) FILTER (day < '2025-07-01') AS last_order_date,
               bool_or(day BETWEEN '2025-07-01' AND '2025-12-31') AS bought_again
        FROM $customer_purchases GROUP BY ALL HAVING last_order_date IS NOT NULL
    """
    assert_matches_sql(
        predictions.drop("probability"), small_source, expand_sql_references(outcomes)
    )
    outcome, chance = np.array(
        predictions.select("bought_again", "probability").collect()
    ).T
    error = ((outcome - chance) ** 2).mean()
    assert error <= 0.8 * outcome.var()
    assert read_evaluation_metrics(spark, target)[
        "mean_squared_error"
    ] == pytest.approx(error)
    assert RepeatPurchaseModel.load(
        get_model_table(spark, target, "repeat_purchase")
    ).weights


@pytest.mark.parametrize("source_name", ["small_source", "odd_source"])
def test_recommendations_are_new_complete_and_beat_popularity(
    spark, request, source_name, target
):
    source = request.getfixturevalue(source_name)
    purchases = """
        SELECT customer_id, sls_prd_key, min(day) < '2025-07-01' FROM $customer_purchases
        SEMI JOIN $silver_products ON prd_key = sls_prd_key GROUP BY ALL
    """
    owned = defaultdict(set)
    later = defaultdict(set)
    offered = defaultdict(list)
    for buyer, product, is_training in sql(source, expand_sql_references(purchases))[1]:
        (owned if is_training else later)[buyer].add(product)
    buyers = Counter(product for products in owned.values() for product in products)
    ranking = sorted(buyers, key=lambda product: (-buyers[product], product))
    for row in sorted(recommend_products(spark, source, target).collect()):
        offered[row.customer_id].append(row)

    hits = popular_hits = 0
    assert set(offered) <= set(owned)
    for buyer, products in owned.items():
        rows, new = offered[buyer], [
            product for product in ranking if product not in products
        ]
        chosen = {row.product_number for row in rows}
        assert chosen <= set(new) and len(chosen) == min(10, len(new))
        assert [row.position for row in rows] == list(range(1, len(chosen) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += bool(chosen & later.get(buyer, set()))
        popular_hits += bool(set(new[:10]) & later.get(buyer, set()))

    tested = len(owned.keys() & later.keys())
    assert hits > popular_hits or tested < 500
    assert read_evaluation_metrics(spark, target) == pytest.approx(
        {"hit_rate": hits / tested, "popularity_hit_rate": popular_hits / tested}
    )


def test_forecast_beats_the_previous_quarter(spark, small_source, target):
    forecast = forecast_category_demand(spark, small_source, target)
    actuals = """
        SELECT category, sls_order_dt AS forecast_date, count(*) AS actual_lines FROM $silver_sales
        JOIN (SELECT DISTINCT product_number, category FROM $dim_products WHERE category NOTNULL)
            ON product_number = sls_prd_key
        WHERE sls_order_dt BETWEEN '2025-10-01' AND '2025-12-31' GROUP BY ALL
    """
    busy_days = forecast.where("actual_lines > 0").select(*forecast.columns[:3])
    assert_matches_sql(busy_days, small_source, expand_sql_references(actuals))
    assert {row["count"] for row in forecast.groupBy("category").count().collect()} == {
        92
    }
    actual, baseline, predicted = np.array(
        forecast.select(*forecast.columns[2:]).collect()
    ).T
    errors = {
        "absolute_error": abs(predicted - actual).sum(),
        "baseline_error": abs(baseline - actual).sum(),
    }
    assert (
        predicted.min() >= 0
        and errors["absolute_error"] <= 0.9 * errors["baseline_error"]
    )
    assert read_evaluation_metrics(spark, target) == pytest.approx(errors)


def test_young_category_gets_its_mean_and_a_mistyped_year_nothing(spark):
    start = date(2025, 10, 1)
    mistyped = date(1899, 5, 5)
    history = [("young", start - timedelta(age), 6) for age in range(1, 71)]
    history += [("young", mistyped, 1), ("ghost", mistyped, 1)]
    demand = make_df(spark, "category string, day date, lines bigint", history)
    forecast = forecast_demand(demand, start, days=7)
    means = dict(forecast.groupBy("category").avg("forecast_lines").collect())
    assert means == pytest.approx({"young": 6, "ghost": 0})


def test_category_is_learned_from_the_name_and_the_model_can_be_reused(
    spark, small_source, target
):
    rows = predict_missing_category(spark, small_source, target).collect()
    trained = {row.category for row in rows if row.role == "train"}
    tested = [row for row in rows if row.role == "test"]
    accuracy = np.mean([row.predicted_category == row.category for row in tested])
    assert {row.predicted_category for row in rows} <= trained
    assert accuracy >= 0.7
    assert read_evaluation_metrics(spark, target) == pytest.approx(
        {"accuracy": accuracy}
    )

    model = CategoryModel.load(get_model_table(spark, target, "product_category"))
    unnamed = make_df(
        spark, "product_name string, cost int, product_line string", [(None, -5, None)]
    )
    assert model.predict(unnamed).first().predicted_category in trained


def test_planted_second_registrations_are_found(spark, tmp_path):
    # The people, their typos and their changes of name are made up for the test.
    rng = random.Random(11)

    def name():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    first_names = [name() for _ in range(300)]
    people = [
        (
            rng.choice(first_names),
            name(),
            date(1950, 1, 1) + timedelta(rng.randrange(20_000)),
        )
        for _ in range(2_000)
    ]
    # A third of all customers are strangers who share a first name and a placeholder birth date.
    people += [("Guest", name() + name(), date(1900, 1, 1)) for _ in range(1_000)]
    planted = {(original, len(people) + original) for original in range(200)}
    for original, (first, last, born) in enumerate(people[:200]):
        people.append(
            [
                (first, last + "e", born),
                (f" {first}", name(), born),
                (first + "h", last, born),
            ][original % 3]
        )
    tables = {
        CUSTOMERS: [
            customer(at, first, last) for at, (first, last, _) in enumerate(people)
        ],
        DEMOGRAPHICS: [
            (f"K{at}", born, None) for at, (_, _, born) in enumerate(people)
        ],
        LOCATIONS: [(f"K{at}", "DE" if at % 2 else "US") for at in range(len(people))],
    }
    matches = learn_customer_matches(
        spark, write_source(tmp_path, tables), min_probability=0.5
    )
    found = set(to_multiset(matches.select("customer_id_a", "customer_id_b")))
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found & planted) >= 0.95 * len(found)


def test_held_out_lines_do_not_influence_predictions(spark, odd_source, tmp_path):
    def check(case):
        job, cutoff, outcome = case
        tables = generate_edge_case_tables()
        tables[SALES] = [line for line in tables[SALES] if (line[3] or 0) < cutoff]
        with_future, without = parallel_map(
            lambda source: sorted(job(spark, source).drop(*outcome).collect()),
            [odd_source, write_source(tmp_path / job.__name__, tables)],
        )
        assert with_future, job
        assert [row[:-1] for row in with_future] == [row[:-1] for row in without], job
        assert [row[-1] for row in with_future] == pytest.approx(
            [row[-1] for row in without]
        ), job

    parallel_map(
        check,
        [
            (predict_repeat_purchase, 20250701, ["bought_again"]),
            (recommend_products, 20250701, []),
            (forecast_category_demand, 20251001, ["actual_lines"]),
        ],
    )


def test_odd_rows_and_a_lone_row_all_get_a_prediction(spark, odd_source, tmp_path):
    def check(case):
        job, source = case
        predictions = [row[-1] for row in job(spark, source).collect()]
        assert predictions and None not in predictions, case

    lone = {
        CUSTOMERS: [customer(1)],
        SALES: [make_sale()],
        PRODUCTS: [(1, "AB-CD-P1", None, None, None, None, None)],
        CATEGORIES: [("AB_CD", "", None, None)],
    }
    jobs = [customer_segments, predict_missing_category]
    parallel_map(
        check, itertools.product(jobs, [odd_source, write_source(tmp_path, lone)])
    )


def test_no_data_gives_no_predictions(spark, empty_source):
    jobs = [
        customer_segments,
        predict_repeat_purchase,
        recommend_products,
        forecast_category_demand,
        predict_missing_category,
        learn_customer_matches,
    ]
    assert parallel_map(lambda job: job(spark, empty_source).count(), jobs) == [
        0
    ] * len(jobs)
