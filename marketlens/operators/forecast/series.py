"""Monthly series: parsing, holdout split, forecast calendars and model features.

A series is a long DataFrame ``(series_id, ds, y)``. All per-series work is grouped by
``series_id``; since ``(series_id, ds)`` is unique and ``ds`` is a month start, a series
holds at most a dozen rows per year, which bounds every per-series window and list here.

Features follow the trend-plus-seasonality model of Taylor and Letham, "Forecasting at
Scale" (2018): time scaled to [0, 1] over the training months, hinge terms
``max(0, t - s_j)`` at changepoints placed in the first 80% of the training rows, and
Fourier terms of days since 1970-01-01.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR_DAYS = 365.25
MONTH_DAYS = 30.5
YEARLY_ORDER = 10
MONTHLY_ORDER = 5
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8


def parse_series(raw: DataFrame) -> DataFrame:
    """``ds`` text ``yyyy/MM/dd`` parsed to a DATE; rows with NULL ``y`` dropped."""
    return raw.where(F.col("y").isNotNull()).select(
        "series_id", F.try_to_date("ds", "yyyy/MM/dd").alias("ds"), "y"
    ).where(F.col("ds").isNotNull())


def holdout_split(series: DataFrame, n: int = 4) -> DataFrame:
    """Mark each series' last ``n`` rows (in ``ds`` order) 'test' and the rest 'train'."""
    last_first = Window.partitionBy("series_id").orderBy(F.desc("ds"))
    return series.withColumn(
        "split", F.when(F.row_number().over(last_first) <= n, F.lit("test")).otherwise(F.lit("train"))
    ).select("series_id", "ds", "y", "split")


def train_stats(split: DataFrame, max_changepoints: int = MAX_CHANGEPOINTS,
                changepoint_range: float = CHANGEPOINT_RANGE) -> DataFrame:
    """Per series with training rows: first/last train date, row count and changepoints.

    With ``m`` train rows, ``h = floor(range x m)`` and ``c = min(max, h - 1)``; the
    changepoints sit at train rows ``round_half_even(i (h - 1) / c)``, i = 1..c, and are
    given as scaled times ``t``. The sorted train dates are gathered per series, a list
    bounded by the series' months.
    """
    train = split.where(F.col("split") == "train")
    stats = train.groupBy("series_id").agg(
        F.min("ds").alias("ds0"),
        F.max("ds").alias("ds_last"),
        F.count(F.lit(1)).alias("n_train"),
        F.array_sort(F.collect_list("ds")).alias("_dates"),
    )
    h = F.floor(F.col("n_train") * F.lit(changepoint_range))
    c = F.least(F.lit(max_changepoints), h - 1)
    span = F.datediff("ds_last", "ds0")
    positions = F.transform(
        F.sequence(F.lit(1), F.greatest(c, F.lit(1))), lambda i: F.bround(i * (h - 1) / c, 0).cast("int")
    )
    cps = F.transform(
        positions, lambda p: F.datediff(F.element_at("_dates", p + 1), F.col("ds0")) / span
    )
    empty = F.array().cast("array<double>")
    return stats.select(
        "series_id",
        "ds0",
        "ds_last",
        "n_train",
        span.alias("span_days"),
        F.when((c >= 1) & (span > 0), cps).otherwise(empty).alias("changepoints"),
    )


def future_calendar(split: DataFrame, periods: int = 12) -> DataFrame:
    """Per series with train rows: its train dates plus the next ``periods`` month starts."""
    train = split.where(F.col("split") == "train").select("series_id", "ds", F.lit(False).alias("is_future"))
    last = train.groupBy("series_id").agg(F.max("ds").alias("last"))
    ahead = last.select(
        "series_id",
        F.explode(
            F.sequence(F.add_months("last", 1), F.add_months("last", periods), F.expr("INTERVAL 1 MONTH"))
        ).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return train.unionByName(ahead)


def fourier(ds: Column, period: float, order: int) -> Column:
    """``[sin_1, cos_1, ..., sin_order, cos_order]`` of ``2 pi k d / period``, d = days since 1970."""
    d = F.unix_date(ds).cast("double")
    terms = []
    for k in range(1, order + 1):
        w = 2.0 * math.pi * k / period
        terms += [F.sin(d * w), F.cos(d * w)]
    return F.array(*terms) if terms else F.array().cast("array<double>")


def seasonal_features(df: DataFrame, period: float = MONTH_DAYS, order: int = MONTHLY_ORDER) -> DataFrame:
    """Fourier terms as columns ``sin_k, cos_k`` for each row's ``ds``."""
    d = F.unix_date("ds").cast("double")
    cols = []
    for k in range(1, order + 1):
        w = 2.0 * math.pi * k / period
        cols += [F.sin(d * w).alias(f"sin_{k}"), F.cos(d * w).alias(f"cos_{k}")]
    return df.select("series_id", "ds", *cols)


def scaled_time(ds: Column, ds0: Column, span_days: Column) -> Column:
    """Time scaled so the first train date is 0 and the last is 1; 0 throughout for a single date."""
    return F.when(span_days > 0, F.datediff(ds, ds0) / span_days).otherwise(F.lit(0.0))


def hinges(t: Column, changepoints: Column) -> Column:
    return F.transform(changepoints, lambda s: F.greatest(t - s, F.lit(0.0)))


def trend_features(calendar: DataFrame, stats: DataFrame, min_train: int = 2) -> DataFrame:
    """Scaled time, changepoints and hinge terms for each calendar date of a series."""
    eligible = stats.where(F.col("n_train") >= min_train)
    rows = calendar.select("series_id", "ds").join(eligible, "series_id", "inner")
    t = scaled_time(F.col("ds"), F.col("ds0"), F.col("span_days"))
    return rows.select("series_id", "ds", t.alias("t"), "changepoints", hinges(t, F.col("changepoints")).alias("hinges"))


def model_features(rows: DataFrame, stats: DataFrame, monthly: bool, min_train: int = 2) -> DataFrame:
    """Rows ``(series_id, ds, ...)`` with the model's design features for their series.

    ``t`` and ``hinges`` from the series' train statistics, ``yearly`` Fourier terms, and
    ``monthly`` terms when ``monthly`` is set.
    """
    eligible = stats.where(F.col("n_train") >= min_train)
    joined = rows.join(eligible, "series_id", "inner")
    t = scaled_time(F.col("ds"), F.col("ds0"), F.col("span_days"))
    yearly = fourier(F.col("ds"), YEAR_DAYS, YEARLY_ORDER)
    monthly_f = fourier(F.col("ds"), MONTH_DAYS, MONTHLY_ORDER) if monthly else F.array().cast("array<double>")
    return joined.withColumns(
        {"t": t, "hinges": hinges(t, F.col("changepoints")), "yearly": yearly, "monthly": monthly_f}
    )
