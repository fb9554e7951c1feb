"""Daily demand forecasts per category: last year's level * yearly seasonality * weekday factor.

Seasonality uses the first Fourier harmonics, fitted on all complete years of a category's history.
Sines and cosines are orthogonal over complete years, so the least-squares coefficients reduce to
sums and one aggregation fits every category. Weekday factors are shared by all categories.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.functions.columns import safe_divide, total
from starsmith.models.records import report_evaluation
from starsmith.operators.joins import balanced_join
from starsmith.operators.profiling import group_counts
from starsmith.plans.gold import DIM_PRODUCTS
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import Warehouse
from starsmith.sources.staging import prepare_join_lookup, stage

DAYS_PER_YEAR = 365
SPARSE_YEAR_SHARE = 0.05
HARMONICS = 2
WEEKDAY_PRIOR_LINES = 20


def aggregate_daily_demand(layers: Layers) -> DataFrame:
    """Count order lines per category and day. A line counts once per category of its product."""
    products_df = layers.dimension(DIM_PRODUCTS, ["product_number", "category"])
    categories_df = prepare_join_lookup(
        products_df.dropna().distinct().toDF("sls_prd_key", "category")
    )
    lines_df = balanced_join(
        layers.sales_with("sls_order_dt"), categories_df, ["sls_prd_key"]
    )
    return group_counts(
        lines_df, ["category", F.col("sls_order_dt").alias("day")], name="lines"
    )


def _fourier_terms() -> list[Column]:
    angle = F.unix_date("day") * (2 * math.pi / DAYS_PER_YEAR)
    return [
        trig_fn(angle * order)
        for order in range(1, HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def _weekday_factor(history_df: DataFrame) -> Column:
    lines_by_weekday = dict(history_df.groupBy(F.weekday("day")).sum("lines").collect())
    smoothed_counts = [
        lines_by_weekday.get(weekday, 0) + WEEKDAY_PRIOR_LINES for weekday in range(7)
    ]
    return F.lit([7 * count / sum(smoothed_counts) for count in smoothed_counts])[
        F.weekday("day")
    ]


def _estimate_history_days(history_df: DataFrame, age: Column) -> int:
    """Estimate the length of the sales history in days, rounded up to whole years.

    Mistyped years must not extend the history. A year is excluded as an outlier if it is both
    sparse relative to the busiest year and separated from the well-populated years by an empty one.
    """
    lines_by_year = dict(
        history_df.groupBy(F.ceil(age / DAYS_PER_YEAR)).sum("lines").collect()
    )
    min_lines = SPARSE_YEAR_SHARE * max(lines_by_year.values(), default=0)
    n_years = max(
        (year for year, count in lines_by_year.items() if count >= min_lines), default=0
    )
    while n_years + 1 in lines_by_year:
        n_years += 1
    return n_years * DAYS_PER_YEAR


def forecast_demand(history_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast `days` days from `start` per category, given prior `aggregate_daily_demand` output.

    Adds baseline_lines, the daily mean of the preceding period of the same length. A category
    with less than a year of history uses its mean to date, without yearly seasonality.
    """
    age = F.datediff(F.lit(start), "day")
    lines = F.col("lines")
    span = F.col("span")
    plausible_age = F.when(age <= _estimate_history_days(history_df, age), age)
    spans_df = history_df.withColumn(
        "span", F.max(plausible_age).over(Window.partitionBy("category"))
    )

    level_days = F.least(span, F.lit(DAYS_PER_YEAR))
    full_year_lines = F.when(age <= span - span % DAYS_PER_YEAR, lines)
    amplitudes = (
        safe_divide(2 * F.sum(full_year_lines * term), F.sum(full_year_lines))
        for term in _fourier_terms()
    )
    params_df = spans_df.groupBy("category").agg(
        (total(F.when(age <= level_days, lines)) / F.max(level_days)).alias("level"),
        F.array(*map(F.zeroifnull, amplitudes)).alias("amplitudes"),
        (total(F.when(age <= days, lines)) / days).alias("baseline_lines"),
    )

    forecast_dates = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    seasonality = 1 + sum(
        F.col("amplitudes")[i] * term for i, term in enumerate(_fourier_terms())
    )
    forecast = (
        F.col("level")
        * F.greatest(seasonality, F.lit(0.0))
        * _weekday_factor(history_df)
    )
    return params_df.withColumn("day", F.explode(forecast_dates)).select(
        "category", "day", "baseline_lines", forecast.alias("forecast_lines")
    )


def forecast_category_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2025, 10, 1),
    days: int = 92,
) -> DataFrame:
    """Forecast each category's daily order lines from `cutoff` and join them with the actuals.

    Trains only on lines before `cutoff`. Reports the total absolute error of the forecast and of
    a naive baseline that carries forward the preceding period's daily mean.
    """
    demand_df = stage(aggregate_daily_demand(Layers(spark, source)))
    forecast_df = forecast_demand(demand_df.where(F.col("day") < cutoff), cutoff, days)
    result_df = stage(
        forecast_df.join(demand_df, ["category", "day"], "left").select(
            "category",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("lines").alias("actual_lines"),
            "baseline_lines",
            "forecast_lines",
        )
    )
    metrics_df = result_df.selectExpr(
        "sum(abs(forecast_lines - actual_lines)) AS absolute_error",
        "sum(abs(baseline_lines - actual_lines)) AS baseline_error",
    )
    report_evaluation(
        Warehouse(spark, target), "category_demand", metrics_df.first().asDict()
    )
    return result_df
