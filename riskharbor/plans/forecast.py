"""Demand forecasting jobs: weekly series, features, splits, per-series
regressors, recursive forecasts and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import forecast as fc
from riskharbor.plans.workspace import Workspace


def _series_features(ws: Workspace) -> DataFrame:
    def build():
        weekly = fc.weekly_demand(ws.demand_signals())
        ws.warehouse.overwrite(fc.time_split(fc.series_features(weekly)), "series_features")

    return ws.table_once("series_features", build)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total demand per category and Sunday-labelled week."""
    return fc.weekly_demand(Workspace.of(spark, data_dir).demand_signals())


def weekly_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling and calendar features of each series with 60+ weeks."""
    feats = _series_features(Workspace.of(spark, data_dir))
    return feats.select("product_category", "week_end", "total_demand", *fc.SERIES_FEATURES)


def forecast_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/validation split in time of each series."""
    return _series_features(Workspace.of(spark, data_dir)).select("product_category", "week_end", "split")


def fit_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted regressor per series, with its validation errors."""
    return fc.fit_series_models(_series_features(Workspace.of(spark, data_dir)))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of the stand-in prediction (the 4-week rolling mean)."""
    feats = _series_features(Workspace.of(spark, data_dir))
    return fc.forecast_errors(feats.filter(F.col("split") == "validation"), "rolling_mean_4")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-week recursive forecast with the stand-in model."""
    return fc.recursive_forecast(_series_features(Workspace.of(spark, data_dir)))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in forecasts with 95% bands from the validation residual spread."""
    return fc.forecast_intervals(recursive_forecast(spark, data_dir), forecast_errors(spark, data_dir))


def forecast_for_category(spark: SparkSession, data_dir: str, category: str = "Trail Footwear") -> DataFrame:
    """One category's forecast rows in date order."""
    return fc.forecast_for(forecast_intervals(spark, data_dir), category)


def forecast_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted categories that have forecasts."""
    return fc.forecast_categories(forecast_intervals(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak, mean and number of forecast weeks per category."""
    return fc.forecast_summary(forecast_intervals(spark, data_dir))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' regressor, forecast five weeks with 95% bands and
    replace the demand_forecasts table (left unchanged when nothing is
    forecast); per-series MAE and RMSE go to forecast_metrics."""
    ws = Workspace.of(spark, data_dir)
    feats = _series_features(ws)
    runs = ws.warehouse.overwrite(fc.forecast_series(feats), "forecast_runs")
    ok = runs.filter(F.col("status") == "ok")
    errors = ok.select("product_category", "residual_std").distinct()
    bands = fc.forecast_intervals(ok.select("product_category", "forecast_date", "predicted_qty"), errors)
    ws.warehouse.overwrite(
        runs.groupBy("product_category", "status").agg(F.max("mae").alias("mae"), F.max("rmse").alias("rmse")),
        "forecast_metrics",
    )
    if not bands.isEmpty():
        ws.warehouse.overwrite(bands, "demand_forecasts")
    elif not ws.warehouse.exists("demand_forecasts"):
        return bands
    return ws.warehouse.read("demand_forecasts").select(
        "product_category", "forecast_date", "predicted_qty", "lower_bound", "upper_bound"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and band coverage of the five-week forecast from every past
    validation week, to see how far the current one can be trusted."""
    feats = _series_features(Workspace.of(spark, data_dir))
    return fc.backtest_errors(fc.past_forecasts(feats), weekly_demand(spark, data_dir))
