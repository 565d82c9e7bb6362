"""Runnable forecasting jobs over a data folder's ``monthly_series`` (and ``web_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import clickstream
from marketlens.operators.forecast import search, series as ts
from marketlens.operators.forecast.holidays import PARTS, forecast_days
from marketlens.operators.forecast.model import fit_models as fit, prediction_intervals as intervals
from marketlens.operators.forecast.model import predict as point_forecast
from marketlens.operators.forecast.stationarity import stationarity
from marketlens.sources.events import read_web_events
from marketlens.sources.files import coerce_types, csv_export, csv_ingest
from marketlens.sources.storage import default_store, materialize_table
from marketlens.sources.tables import read_table

REPORT_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ds", T.DateType()),
    *(T.StructField(name, T.DoubleType()) for name in ("y_forecast", "y_upper", "y_lower")),
])


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.holdout_split(ts.parse_series(read_table(spark, data_dir, "monthly_series")))


def _winners(spark: SparkSession, data_dir: str, split: DataFrame) -> DataFrame:
    """The best setting of every series, searched once for all jobs over the same rows.

    The stored table is named after a checksum of the rows, so changed input is searched anew.
    """
    row = F.xxhash64("series_id", "ds", "y", "split").cast("decimal(38,0)")
    rows, total = split.agg(F.count("*"), F.sum(row)).first()
    store, table = default_store(spark, data_dir), f"forecast_winners_{rows}_{abs(total or 0)}"
    if store.exists(spark, table):
        return store.read(spark, table)
    found = search.best_parameters(search.grid_search(split), search.parameter_grid(spark))
    return materialize_table(found, store, table)


def _tuned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The split series and their tuned forecast."""
    split = _split(spark, data_dir)
    return split, search.tuned_forecast(split, _winners(spark, data_dir, split))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir)


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.future_calendar(_split(spark, data_dir))


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "monthly_series")
    dated = raw.select("series_id", F.try_to_date("ds", "yyyy/MM/dd").alias("ds"))
    return ts.seasonal_features(dated)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    return ts.trend_features(ts.future_calendar(split), ts.train_stats(split))


def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient rows for every series and every candidate of the search grid."""
    split = _split(spark, data_dir)
    train = ts.model_features(split.where(F.col("split") == "train"), ts.train_stats(split), monthly=True)
    return fit(train, search.grid_candidates())


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    return point_forecast(search.default_models(split), ts.future_calendar(split))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    return intervals(search.default_models(split), ts.future_calendar(split))


def holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.holdout_mape(_split(spark, data_dir))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.grid_search(_split(spark, data_dir))


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.best_parameters(grid_search(spark, data_dir), search.parameter_grid(spark))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.forecast_components(_tuned(spark, data_dir)[1])


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.actual_vs_forecast(*_tuned(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each series' holdout values inside the tuned model's 80% band."""
    split = _split(spark, data_dir)
    return search.forecast_coverage(split, search.tuned_holdout(split, _winners(spark, data_dir, split)))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly series, whether it returns to a level or wanders."""
    return stationarity(_split(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, errors of a last-value, a default and a tuned forecast on months none of them saw."""
    return search.backtest(_split(spark, data_dir), spark)


def default_forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.default_forecast_mape(_split(spark, data_dir))


def tuned_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per series, refit the winner on train, export a rounded 16-month forecast as CSV.

    The CSV (headered, no index column) is written to the data folder's store and the
    job returns it read back under its declared schema.
    """
    report = search.forecast_report(_tuned(spark, data_dir)[1])
    path = default_store(spark, data_dir).export("tuned_forecast")
    csv_export(report, path)
    return coerce_types(csv_ingest(spark, path, REPORT_SCHEMA), {f.name: f.dataType for f in REPORT_SCHEMA.fields})


def session_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly session starts per traffic source, forecast six months past the history."""
    history = clickstream.monthly_session_starts(read_web_events(spark, data_dir))
    as_series = history.select(
        F.col("traffic_source").alias("series_id"),
        F.col("month").alias("ds"),
        F.col("sessions").cast("double").alias("y"),
        F.lit("train").alias("split"),
    )
    forecast = search.default_forecast(as_series, periods=6, min_train=1)
    out = forecast.select("series_id", "ds", "yhat", "yhat_lower", "yhat_upper").join(
        history.select(F.col("traffic_source").alias("series_id"), F.col("month").alias("ds"), "sessions"),
        ["series_id", "ds"],
        "left",
    )
    return out.select(
        F.col("series_id").alias("traffic_source"),
        F.col("ds").alias("month"),
        "sessions",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


def holiday_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases per traffic source, a year ahead, with what each holiday adds to them."""
    history = clickstream.daily_purchases(read_web_events(spark, data_dir))
    forecast = forecast_days(history.select(F.col("traffic_source").alias("series_id"), "ds", F.col("purchases").alias("y")))
    return forecast.select(
        F.col("series_id").alias("traffic_source"), "ds", "holiday", F.col("y").cast("long").alias("purchases"), *PARTS, "yhat")
