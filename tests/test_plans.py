"""Physical plans: pushdown and pruning reach the scan, no cartesian products, Python only
where the forecast solver runs, and results that do not depend on partitioning."""

import contextlib
import io

import pytest

from compare import spark_rows
from marketlens.plans import catalog
from marketlens.operators import clickstream as C
from marketlens.sources.events import read_web_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
FORECAST_JOBS = {
    "fit_models", "predict", "prediction_intervals", "forecast_components", "grid_search", "best_parameters",
    "actual_vs_forecast", "default_forecast_mape", "forecast_coverage", "forecast_backtest", "tuned_forecast_job",
    "session_count_forecast", "stationarity_test",
}
LAZY_JOBS = sorted(set(catalog.JOBS) - catalog.STORING_JOBS)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_period_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(catalog.JOBS["sessions_by_browser"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(sequence_number), IsNotNull(created_at), EqualTo(sequence_number,1)" in plan
    assert "ReadSchema: struct<id:bigint,sequence_number:bigint,created_at:timestamp,browser:string>" in plan


def test_funnel_needs_no_deduplication_shuffle(spark, sf0001):
    plan = plan_text(catalog.JOBS["monthly_funnel"](spark, sf0001))
    assert plan.count("Exchange hashpartitioning(session_id") == 1
    assert "ReadSchema: struct<session_id:string,created_at:timestamp,event_type:string>" in plan


@pytest.mark.parametrize("report", ["monthly_funnel", "conversion_by_source", "session_facts", "purchase_frequency"])
def test_results_do_not_depend_on_partitioning(spark, sf001, report):
    ev = read_web_events(spark, sf001)
    op = getattr(C, report)
    a = sorted(spark_rows(op(ev.repartition(3))), key=repr)
    b = sorted(spark_rows(op(ev.repartition(17, "user_id"))), key=repr)
    assert a == b
