"""Forecast each submitter's weekly listing count as a baseline for incoming deliveries.

Truncated and inflated deliveries would distort a mean, so the forecast combines rolling medians over several
window sizes. Each is weighted by its backtest accuracy across all submitters.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    date_add,
    explode,
    lit,
    max_by,
    transform,
    unix_date,
)

from tillroll.functions.logic import is_active_and_not_null
from tillroll.functions.numbers import array_median, array_sum
from tillroll.functions.time import dates_between, sales_week, sales_week_lit
from tillroll.sources.schemas import INTEGER, REAL, columns
from tillroll.vocabulary import STORE_WEEK_KEY

HORIZON_WEEKS = 4
WINDOWS = (3, 5, 8, 13)
WINDOW_WEIGHT = columns(window_weeks=INTEGER, weight=REAL)


def compute_weekly_volumes(matched: DataFrame) -> DataFrame:
    """Count distinct store-material pairs per submitter and week."""
    return (
        matched.where(is_active_and_not_null(*STORE_WEEK_KEY, "material_id"))
        .groupBy("submitter", sales_week().alias("week_date"))
        .agg(count_distinct("store_id", "material_id").alias("actual_volume"))
    )


def fit_weights(volumes: DataFrame, last_known_week: date) -> dict[int, float]:
    """Weight each window by the inverse square of its total absolute error, backtested from every past week."""
    future_volumes = collect_list("actual_volume").over(
        _submitter_week_window().rangeBetween(1, 7 * HORIZON_WEEKS)
    )
    backtest = _with_medians(volumes, last_known_week).withColumn(
        "following", future_volumes
    )

    def sum_absolute_errors(window: int) -> Column:
        return F.sum(
            array_sum(
                transform(
                    "following", lambda actual: F.abs(actual - _median_column(window))
                )
            )
        )

    scores = [
        (1 + (error or 0)) ** -2
        for error in backtest.agg(*map(sum_absolute_errors, WINDOWS)).first()
    ]
    return {
        window: score / sum(scores)
        for window, score in zip(WINDOWS, scores, strict=True)
    }


def forecast_volumes(
    volumes: DataFrame, weights: dict[int, float], last_known_week: date
) -> DataFrame:
    """Forecast the next four weeks for submitters seen in the last four, including actuals where available."""
    horizon = timedelta(weeks=HORIZON_WEEKS)
    forecast_weeks = dates_between(
        date_add(sales_week_lit(last_known_week), 7), lit(last_known_week + horizon), 7
    )
    weighted_forecast = sum(
        weight * _median_column(window) for window, weight in weights.items()
    )
    return (
        _with_medians(volumes, last_known_week)
        .where(col("week_date") > last_known_week - horizon)
        .groupBy("submitter")
        .agg(max_by(weighted_forecast, "week_date").alias("forecast_volume"))
        .withColumn("week_date", explode(forecast_weeks))
        .join(volumes, ["submitter", "week_date"], "left")
        .select("submitter", "week_date", "actual_volume", "forecast_volume")
    )


def mean_absolute_error(forecasts: DataFrame) -> float | None:
    return forecasts.agg(
        avg(F.abs(col("actual_volume") - col("forecast_volume")))
    ).first()[0]


def _submitter_week_window() -> WindowSpec:
    return Window.partitionBy("submitter").orderBy(unix_date("week_date"))


def _with_medians(volumes: DataFrame, last_known_week: date) -> DataFrame:
    actuals = collect_list("actual_volume")
    medians = {
        f"median_{n}": array_median(
            actuals.over(_submitter_week_window().rowsBetween(1 - n, 0))
        )
        for n in WINDOWS
    }
    return volumes.where(col("week_date") <= last_known_week).withColumns(medians)


def _median_column(window: int) -> Column:
    return col(f"median_{window}")
