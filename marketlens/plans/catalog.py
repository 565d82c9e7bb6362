"""The job catalog: every runnable job of ``(spark, data_dir)`` by name.

Used by the command-line runner (``python -m marketlens``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import clickstream, diner, forecasting, kitchen, loads, streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "session_facts": clickstream.session_facts,
    "sessions_by_browser": clickstream.sessions_by_browser,
    "sessions_by_source": clickstream.sessions_by_source,
    "visitor_mix": clickstream.visitor_mix,
    "bounce_by_visitor_type": clickstream.bounce_by_visitor_type,
    "guest_bounce_by_source": clickstream.guest_bounce_by_source,
    "conversion_by_source": clickstream.conversion_by_source,
    "cumulative_conversion": clickstream.cumulative_conversion,
    "monthly_funnel": clickstream.monthly_funnel,
    "funnel_by_source": clickstream.funnel_by_source,
    "funnel_totals": clickstream.funnel_totals,
    "product_views_histogram": clickstream.product_views_histogram,
    "cart_size_histogram": clickstream.cart_size_histogram,
    "purchase_frequency": clickstream.purchase_frequency,
    "abandoned_cart_reminders": clickstream.abandoned_cart_reminders,
    "repeat_purchase_cohorts": clickstream.repeat_purchase_cohorts,
    "product_suggestions": clickstream.product_suggestions,
    "member_suggestions": clickstream.member_suggestions,
    "rolling_active_members": clickstream.rolling_active_members,
    "first_source_sales": clickstream.first_source_sales,
    "approx_monthly_sessions": clickstream.approx_monthly_sessions,
    "approx_product_views_quantiles": clickstream.approx_product_views_quantiles,
    "events_load": loads.events_load,
    "events_stream_load": streams.events_stream_load,
    "funnel_stream": streams.funnel_stream,
    "conversion_stream": streams.conversion_stream,
    "session_facts_stream": streams.session_facts_stream,
    "order_lines_load": loads.order_lines_load,
    "deliveries_load": loads.deliveries_load,
    "ratings_load": loads.ratings_load,
    "catalog_append": loads.catalog_append,
    "catalog_listing": kitchen.catalog_listing,
    "column_profile": loads.column_profile,
    "clickstream_report_job": clickstream.clickstream_report_job,
    "customer_loyalty_profile": diner.customer_loyalty_profile,
    "runner_scorecard": kitchen.runner_scorecard,
    "kitchen_data_audit_job": kitchen.kitchen_data_audit_job,
    "enriched_sales": diner.enriched_sales,
    "customer_spend": diner.customer_spend,
    "visit_days": diner.visit_days,
    "first_item": diner.first_item,
    "top_item": diner.top_item,
    "favorite_items": diner.favorite_items,
    "favorite_item_lists": diner.favorite_item_lists,
    "favorite_item_lists_least": diner.favorite_item_lists_least,
    "first_item_after_join": diner.first_item_after_join,
    "first_basket_since_join": diner.first_basket_since_join,
    "item_before_join": diner.item_before_join,
    "basket_before_join": diner.basket_before_join,
    "basket_before_join_latest": diner.basket_before_join_latest,
    "pre_member_spend": diner.pre_member_spend,
    "loyalty_points": diner.loyalty_points,
    "promo_points": diner.promo_points,
    "items_ordered": kitchen.items_ordered,
    "unique_orders": kitchen.unique_orders,
    "deliveries_per_runner": kitchen.deliveries_per_runner,
    "delivered_by_item": kitchen.delivered_by_item,
    "customer_item_counts": kitchen.customer_item_counts,
    "max_items_per_order": kitchen.max_items_per_order,
    "largest_order": kitchen.largest_order,
    "changes_by_customer": kitchen.changes_by_customer,
    "items_with_both_changes": kitchen.items_with_both_changes,
    "volume_by_hour": kitchen.volume_by_hour,
    "volume_by_weekday": kitchen.volume_by_weekday,
    "signups_per_week": kitchen.signups_per_week,
    "signups_per_monday_week": kitchen.signups_per_monday_week,
    "pickup_lag": kitchen.pickup_lag,
    "pickup_lag_elapsed": kitchen.pickup_lag_elapsed,
    "pickup_lag_per_order": kitchen.pickup_lag_per_order,
    "prep_time": kitchen.prep_time,
    "prep_time_elapsed": kitchen.prep_time_elapsed,
    "distance_by_customer": kitchen.distance_by_customer,
    "duration_range": kitchen.duration_range,
    "delivery_speed": kitchen.delivery_speed,
    "success_percent": kitchen.success_percent,
    "success_ratio": kitchen.success_ratio,
    "delivery_report": kitchen.delivery_report,
    "recipe_ingredients": kitchen.recipe_ingredients,
    "top_extra": kitchen.top_extra,
    "top_exclusion": kitchen.top_exclusion,
    "line_labels": kitchen.line_labels,
    "line_ingredients": kitchen.line_ingredients,
    "ingredient_usage": kitchen.ingredient_usage,
    "revenue": kitchen.revenue,
    "revenue_with_extras": kitchen.revenue_with_extras,
    "net_revenue": kitchen.net_revenue,
    "holdout_split": forecasting.holdout_split,
    "future_calendar": forecasting.future_calendar,
    "seasonal_features": forecasting.seasonal_features,
    "trend_features": forecasting.trend_features,
    "fit_models": forecasting.fit_models,
    "predict": forecasting.predict,
    "prediction_intervals": forecasting.prediction_intervals,
    "forecast_components": forecasting.forecast_components,
    "holdout_mape": forecasting.holdout_mape,
    "grid_search": forecasting.grid_search,
    "best_parameters": forecasting.best_parameters,
    "actual_vs_forecast": forecasting.actual_vs_forecast,
    "forecast_coverage": forecasting.forecast_coverage,
    "forecast_backtest": forecasting.forecast_backtest,
    "stationarity_test": forecasting.stationarity_test,
    "default_forecast_mape": forecasting.default_forecast_mape,
    "tuned_forecast_job": forecasting.tuned_forecast_job,
    "session_count_forecast": forecasting.session_count_forecast,
    "holiday_forecast_job": forecasting.holiday_forecast_job,
}

# Jobs that store tables or stream state in the data folder's default store.
STORING_JOBS = {
    "events_load",
    "events_stream_load",
    "funnel_stream",
    "conversion_stream",
    "session_facts_stream",
    "order_lines_load",
    "deliveries_load",
    "ratings_load",
    "catalog_append",
    "clickstream_report_job",
    "tuned_forecast_job",
}
