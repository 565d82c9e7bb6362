"""Daily forecasts: calendar rules, the effect of planted holidays, and how the parts add up."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators.clickstream import daily_purchases
from marketlens.operators.forecast.holidays import forecast_days, with_holidays
from marketlens.plans.forecasting import holiday_forecast_job
from marketlens.sources.events import read_web_events

FIRST = dt.date(2021, 1, 1)


def _history(spark, christmas):
    """Two made-up years of steady growth with a weekly rhythm; 25 December sells ``christmas`` more."""
    days = [FIRST + dt.timedelta(n) for n in range(730)]
    rows = [("shop", d, 100 + 0.05 * n + 8 * math.sin(2 * math.pi * n / 7) + christmas * ((d.month, d.day) == (12, 25)))
            for n, d in enumerate(days)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def test_holiday_dates(spark):
    days = spark.sql("select explode(sequence(date'2022-11-20', date'2024-01-05')) ds")
    found = {(r.ds.isoformat(), r.holiday) for r in with_holidays(days).where("shift = 0").collect()}
    assert found == {("2022-11-25", "Black Friday"), ("2022-12-25", "Christmas"), ("2023-01-01", "New Year"),
                     ("2023-11-24", "Black Friday"), ("2023-12-25", "Christmas"), ("2024-01-01", "New Year")}
    around = with_holidays(days).where("holiday = 'New Year' and year(ds) + month(ds) in (2024, 2034)")
    assert [str(r.ds) for r in around.orderBy("ds").collect()] == ["2022-12-31", "2023-01-01", "2023-01-02"]


def test_planted_holiday_is_found_and_carried_ahead(spark):
    effects = {}
    for planted in (0, 40, 60):
        out = forecast_days(_history(spark, planted)).cache()
        assert out.count() == 730 + 365
        ahead = out.where("ds = date'2023-12-25'").first()
        effects[planted] = ahead.holiday_effect
        assert ahead.y is None
        assert ahead.yhat == pytest.approx(100 + 0.05 * 1088 + 8 * math.sin(2 * math.pi * 1088 / 7) + planted, abs=4)
        assert out.where("holiday is null and holiday_effect <> 0").count() == 0
        assert out.where(F.abs(F.expr("yhat - trend - weekly - yearly - holiday_effect")) > 1e-6).count() == 0
        out.unpersist()
    assert effects[0] == pytest.approx(0, abs=3)
    assert effects[40] == pytest.approx(40, abs=3)
    assert effects[0] < effects[40] < effects[60]


def test_short_and_constant_histories(spark):
    rows = [("one day", FIRST, 3.0), ("unknown", FIRST, None), *(("flat", FIRST + dt.timedelta(n), 0.0) for n in range(9))]
    out = forecast_days(spark.createDataFrame(rows, "series_id string, ds date, y double"), periods=5)
    assert {r.series_id: r["count"] for r in out.groupBy("series_id").count().collect()} == {"one day": 6, "flat": 14}
    assert out.where("yhat is null or isnan(yhat)").count() == 0
    assert out.where("series_id = 'flat' and abs(yhat) > 1e-9").count() == 0


def test_daily_purchases_fill_every_date(spark, sf0001):
    events = read_web_events(spark, sf0001)
    daily = daily_purchases(events)
    bought = events.where("event_type = 'purchase'").dropDuplicates(["id"])
    span = bought.selectExpr("datediff(max(date(created_at)), min(date(created_at))) + 1 n").first().n
    assert daily.agg(F.sum("purchases")).first()[0] == bought.count()
    assert {r["count"] for r in daily.groupBy("traffic_source").count().collect()} == {span}
    job = holiday_forecast_job(spark, sf0001)
    assert job.where("purchases is null").count() == 365 * daily.select("traffic_source").distinct().count()
    assert job.agg(F.sum("purchases")).first()[0] == bought.count()
    assert daily_purchases(events.limit(0)).count() == 0
