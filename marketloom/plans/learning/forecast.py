"""Forecast a company's next-quarter revenue from its quarterly revenue history."""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    last_day,
    lead,
    least,
    lit,
    log,
    month,
    percentile_approx,
    row_number,
    when,
)

from marketloom.functions.dates import month_number
from marketloom.jobs import job
from marketloom.plans.analytics.fundamentals import get_latest_report_per
from marketloom.plans.learning.saved import get_latest_model, save_model
from marketloom.sources.inputs import read_current
from marketloom.sources.schemas import INCOME_STATEMENTS, QUARTERLY
from marketloom.sources.scratch import materialize_with_metrics
from marketloom.sources.warehouse import Warehouse

MODEL_NAME = "revenue_forecast"
MODEL_PARAMS = {"family": "gaussian", "regParam": 1e-5}
# Features and labels (changes in log revenue) are clipped to this magnitude, so that a few outlier
# quarters can't dominate the least-squares fit. Forecasts are not subject to this limit.
_MAX_ABS_CHANGE = 1.0
# Minimum number of prior reports required to forecast a quarter.
_MIN_HISTORY = 5


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _clip_change(change: Column) -> Column:
    return coalesce(_clamp(change, -_MAX_ABS_CHANGE, _MAX_ABS_CHANGE), lit(0.0))


def _feature_columns() -> dict[str, Column]:
    """Build features that estimate the change in log revenue since the last report, for the model to weight."""
    ticker_window = Window.partitionBy("ticker").orderBy("time")
    lookback_windows = {
        "last_report": ticker_window.rowsBetween(-1, -1),
        "last_year": ticker_window.rowsBetween(-4, -1),
        "last_two_years": ticker_window.rowsBetween(-8, -1),
        "same_season": Window.partitionBy("ticker", "season")
        .orderBy("time")
        .rowsBetween(-3, -1),
    }
    features = {"usual_step": avg("step").over(lookback_windows["same_season"])}
    for name, window in lookback_windows.items():
        age = col("time") - avg("time").over(window)
        features[f"{name}_level"] = (
            avg("level").over(window)
            + col("trend") * age
            - lag("level").over(ticker_window)
        )
        features[f"{name}_age"] = age / 10
    return features


def with_features(quarters: DataFrame) -> DataFrame:
    """Add each quarter's change in log revenue as ``step``, and ``features`` computed only from prior quarters."""
    ticker_window = Window.partitionBy("ticker").orderBy("time")
    season_window = Window.partitionBy("ticker", "season").orderBy("time")
    level, time = col("level"), col("time")
    yearly_change = (level - lag(level).over(season_window)) / (
        time - lag(time).over(season_window)
    )
    history_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    features = _feature_columns()
    return (
        quarters.withColumns(
            {
                "level": log(least("total_revenue", lit(sys.float_info.max))),
                "time": month_number("fiscal_date_ending") / 12,
                "season": month("fiscal_date_ending"),
            }
        )
        .withColumns(
            {
                "step": level - lag(level).over(ticker_window),
                "yearly_change": yearly_change,
            }
        )
        .withColumn("trend", _clip_change(avg("yearly_change").over(history_window)))
        .withColumns(features)
        .select(
            "ticker",
            "fiscal_date_ending",
            col("total_revenue").alias("actual_revenue"),
            lag("total_revenue").over(ticker_window).alias("naive_revenue"),
            row_number().over(ticker_window).alias("report_no"),
            lead(time).over(ticker_window).isNull().alias("is_last"),
            _clip_change(col("step")).alias("step"),
            array_to_vector(
                array(*[_clip_change(col(name)) for name in features])
            ).alias("features"),
        )
    )


def predict_revenue(
    features_df: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    """Add ``forecast_revenue``, falling back to the previous quarter's revenue if there is no model."""
    predictions = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", lit(0.0))
    )
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    revenue = col("naive_revenue") * exp(F.round("prediction", 6))
    return predictions.withColumn(
        "forecast_revenue", _clamp(revenue, sys.float_info.min, sys.float_info.max)
    )


def _read_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_current(spark, data_dir, INCOME_STATEMENTS).filter(
        "total_revenue > 0"
    )
    quarters = get_latest_report_per(
        month_number("fiscal_date_ending"), reports, QUARTERLY
    )
    return quarters.select("ticker", "fiscal_date_ending", "total_revenue")


def _median_error(prefix: str) -> Column:
    error = F.abs(col(f"{prefix}_revenue") / col("actual_revenue") - 1)
    return percentile_approx(error, 0.5).alias(f"{prefix}_median_error")


@job
def forecast_quarterly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all but each ticker's last quarter, save the model, and forecast the held-out quarters.

    One model covers all companies, since it uses only relative changes. ``naive_revenue`` is the baseline:
    the previous quarter's revenue.
    """
    is_training = ~col("is_last") & (col("report_no") > 1)
    # Downweight each ticker's first year: unlike the quarters being forecast, it has no seasonal history.
    weight = when(col("report_no") > 4, 1.0).otherwise(0.02)
    features_df = with_features(_read_quarters(spark, data_dir)).withColumn(
        "weight", weight
    )
    examples, counts = materialize_with_metrics(
        features_df, training_rows=count_if(is_training)
    )
    estimator = GeneralizedLinearRegression(
        labelCol="step", weightCol="weight", **MODEL_PARAMS
    )
    model = (
        estimator.fit(examples.filter(is_training)) if counts["training_rows"] else None
    )
    saved_model = save_model(Warehouse(spark, output_dir), MODEL_NAME, model)

    forecasts = predict_revenue(
        examples.filter(col("is_last") & (col("report_no") > _MIN_HISTORY)), model
    )
    errors = forecasts.agg(
        count("*").alias("rows"), _median_error("forecast"), _median_error("naive")
    )
    settings = {
        **MODEL_PARAMS,
        "largest_training_change": _MAX_ABS_CHANGE,
        "features": list(_feature_columns()),
        **counts,
    }
    saved_model.write_card(settings, errors.first().asDict())
    return forecasts.select(
        "ticker",
        "fiscal_date_ending",
        "actual_revenue",
        "naive_revenue",
        "forecast_revenue",
    )


@job
def forecast_next_quarter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast revenue for the quarter after each company's latest report. Requires five quarters of history.

    Reports without positive revenue are excluded from the history but still determine the last reported quarter.
    Uses the latest model in the warehouse, training one first if none exists.
    """
    warehouse = Warehouse(spark, output_dir)
    if not get_latest_model(warehouse, MODEL_NAME):
        forecast_quarterly_revenue(spark, data_dir, warehouse.root.path)
    model = get_latest_model(warehouse, MODEL_NAME).load(
        GeneralizedLinearRegressionModel
    )

    quarters = _read_quarters(spark, data_dir)
    next_quarter_end = last_day(add_months(F.max("fiscal_date_ending"), 3))
    reported = read_current(spark, data_dir, INCOME_STATEMENTS).filter(
        col("report_type") == QUARTERLY
    )
    next_quarters = reported.groupBy("ticker").agg(
        next_quarter_end.alias("fiscal_date_ending")
    )
    features_df = with_features(
        quarters.unionByName(next_quarters, allowMissingColumns=True)
    )
    forecasts = predict_revenue(
        features_df.filter(col("is_last") & (col("report_no") > _MIN_HISTORY)), model
    )
    return forecasts.select(
        "ticker",
        "fiscal_date_ending",
        col("naive_revenue").alias("last_revenue"),
        "forecast_revenue",
    )
