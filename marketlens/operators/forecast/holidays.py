"""Daily forecasts with holiday effects.

The model of :mod:`~marketlens.operators.forecast.model` for daily values, with weekly and yearly
terms and one more term per day of a holiday's window (Taylor and Letham, "Forecasting at Scale",
2018, section 3.3). Each of these days has an effect of its own under a normal prior.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.forecast.model import fit_partitions
from marketlens.operators.forecast.series import CHANGEPOINT_RANGE, MAX_CHANGEPOINTS, YEAR_DAYS, YEARLY_ORDER
from marketlens.operators.forecast.solver import fit_candidates

# Travels to Python workers by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK_DAYS = 7
WEEKLY_ORDER = 3
WINDOW = (-1, 0, 1)  # days around a holiday that have an effect


def _new_year(ds: Column) -> Column:
    return (F.month(ds) == 1) & (F.day(ds) == 1)


def _black_friday(ds: Column) -> Column:
    """The day after November's fourth Thursday."""
    eve = F.date_sub(ds, 1)
    return (F.month(eve) == 11) & (F.weekday(eve) == 3) & F.day(eve).between(22, 28)


def _christmas(ds: Column) -> Column:
    return (F.month(ds) == 12) & (F.day(ds) == 25)


HOLIDAYS: dict[str, Callable[[Column], Column]] = {
    "New Year": _new_year,
    "Black Friday": _black_friday,
    "Christmas": _christmas,
}

PARTS = ["trend", "weekly", "yearly", "holiday_effect"]


def with_holidays(rows: DataFrame, holidays: Mapping[str, Callable[[Column], Column]] = HOLIDAYS) -> DataFrame:
    """Add ``holiday``, the holiday whose window holds ``ds``, and ``shift``, the days since it.

    Both are NULL on other dates. A date in two windows belongs to the holiday listed first.
    """
    found = F.coalesce(*[
        F.when(is_day(F.date_sub("ds", shift)), F.struct(F.lit(name).alias("holiday"), F.lit(shift).alias("shift")))
        for name, is_day in holidays.items() for shift in WINDOW])
    return rows.withColumn("_found", found).select(*rows.columns, "_found.holiday", "_found.shift")


def _waves(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])


def _forecast_group(rows: pd.DataFrame, trend_prior: float, seasonal_prior: float, holiday_prior: float) -> pd.DataFrame:
    """Fit one series on its rows with a value and give the parts of all its rows."""
    known = rows["y"].notna().to_numpy()
    days = (pd.to_datetime(rows["ds"]) - pd.Timestamp(0)).dt.days.to_numpy(float)
    first, span = days[known].min(), np.ptp(days[known])
    t = (days - first) / (span or 1)
    count = max(0, min(MAX_CHANGEPOINTS, int(CHANGEPOINT_RANGE * known.sum()) - 1))
    changes = CHANGEPOINT_RANGE * np.arange(1, count + 1) / max(count, 1)
    hinges = np.maximum(t[:, None] - changes, 0)
    window = rows["holiday"] + rows["shift"].astype("string")
    effects = pd.get_dummies(window, dtype=float).to_numpy()
    terms = {
        "weekly": _waves(days, WEEK_DAYS, WEEKLY_ORDER),
        "yearly": _waves(days, YEAR_DAYS, YEARLY_ORDER),
        # The solver has one prior for all seasonal terms; larger columns stand for a wider one.
        "holiday_effect": effects * (holiday_prior / seasonal_prior),
    }
    design = np.hstack(list(terms.values()))
    scale, trend, seasonal, _, _ = fit_candidates(
        t[known], hinges[known], design[known], rows["y"].to_numpy(float)[known],
        np.array([False]), np.array([trend_prior]), np.array([seasonal_prior]))
    out = rows[["series_id", "ds", "holiday", "y"]].copy()
    out["trend"] = scale * (np.column_stack([np.ones(len(t)), t, hinges]) @ trend[0])
    start = 0
    for name, columns in terms.items():
        end = start + columns.shape[1]
        out[name] = scale * (columns @ seasonal[0, start:end])
        start = end
    return out


def forecast_days(
    history: DataFrame,
    periods: int = 365,
    holidays: Mapping[str, Callable[[Column], Column]] = HOLIDAYS,
    changepoint_prior_scale: float = 0.05,
    seasonality_prior_scale: float = 10.0,
    holidays_prior_scale: float = 10.0,
) -> DataFrame:
    """Forecast daily series ``(series_id, ds, y)`` for ``periods`` days past their last one.

    Returns ``series_id, ds, holiday, y, trend, weekly, yearly, holiday_effect, yhat`` for each
    day of the history and each day ahead, where ``y`` is NULL; ``yhat`` is the sum of the four
    parts. Rows with a NULL ``y`` or ``ds`` are left out. A day of a holiday that the history
    doesn't hold has no effect. One group holds one series, whose size the calendar bounds.
    """
    known = history.where(F.col("y").isNotNull() & F.col("ds").isNotNull()).select("series_id", "ds", F.col("y").cast("double"))
    ahead = known.groupBy("series_id").agg(F.max("ds").alias("last")).select(
        "series_id", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", periods))).alias("ds"),
        F.lit(None).cast("double").alias("y"))
    rows = with_holidays(known.unionByName(ahead) if periods else known, holidays)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        return _forecast_group(group, changepoint_prior_scale, seasonality_prior_scale, holidays_prior_scale)

    parts = ", ".join(f"{p} double" for p in PARTS)
    fitted = rows.repartition(fit_partitions(rows.sparkSession), "series_id").groupBy("series_id").applyInPandas(
        fit, f"series_id string, ds date, holiday string, y double, {parts}")
    return fitted.withColumn("yhat", sum((F.col(p) for p in PARTS[1:]), F.col(PARTS[0])))
