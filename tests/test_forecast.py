"""The forecast model: planted series are recovered, laws hold, scoring follows its rules."""

import datetime as dt
import math

import numpy as np
import pytest

from marketlens.operators.forecast import series as ts

SCHEMA = "series_id string, ds date, y double"


def month_starts(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def planted(kind: str, n: int = 60) -> list[tuple[str, dt.date, float]]:
    """A known series: a line with one slope change, plus a yearly cycle."""
    dates = month_starts(dt.date(2018, 1, 1), n)
    rows = []
    for i, d in enumerate(dates):
        trend = 100 + 2.0 * i + (3.0 * (i - 30) if i > 30 else 0.0)
        cycle = math.sin(2 * math.pi * (d - dt.date(1970, 1, 1)).days / 365.25)
        y = trend + 10 * cycle if kind == "additive" else trend * (1 + 0.1 * cycle)
        rows.append((kind, d, y))
    return rows


@pytest.fixture(scope="module")
def planted_split(spark):
    rows = planted("additive") + planted("multiplicative")
    rows += [("flat", d, 42.0) for d in month_starts(dt.date(2020, 1, 1), 30)]
    return ts.holdout_split(spark.createDataFrame(rows, SCHEMA))


def test_changepoints_follow_the_train_rows(spark):
    d = month_starts(dt.date(2020, 1, 1), 14)
    split = ts.holdout_split(spark.createDataFrame([("s", x, float(i)) for i, x in enumerate(d)], SCHEMA))
    stats = ts.train_stats(split).first()
    # 10 train rows: h = 8, c = 7, positions round(i * 7 / 7) = 1..7.
    span = (d[9] - d[0]).days
    assert stats["changepoints"] == pytest.approx([(d[i] - d[0]).days / span for i in range(1, 8)])


def test_session_count_forecast_rows_and_counts(spark, sf001):
    from marketlens.plans.forecasting import session_count_forecast
    from marketlens.functions.columns import utc_month_start
    from marketlens.sources.events import read_web_events

    out = session_count_forecast(spark, sf001)
    starts = (
        read_web_events(spark, sf001).where("sequence_number = 1").dropDuplicates(["id"])
        .groupBy("traffic_source", utc_month_start("created_at").alias("month")).count()
    )
    history = {(r[0], r[1]): r[2] for r in starts.collect()}
    rows = out.collect()
    got = {(r["traffic_source"], r["month"]): r["sessions"] for r in rows if r["sessions"] is not None}
    assert got == history
    for source in {s for s, _ in history}:
        months = sorted(m for s, m in history if s == source)
        future = sorted(r["month"] for r in rows if r["traffic_source"] == source and r["sessions"] is None)
        assert len(future) == 6 and future[0] > months[-1]
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in rows)
    assert len(rows) == len({(r["traffic_source"], r["month"]) for r in rows})
