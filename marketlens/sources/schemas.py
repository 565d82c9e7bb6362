"""Declared schemas of the raw tables, as the jobs receive them.

Every input is read under one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_EVENTS = _struct(
    ("id", _L),
    ("user_id", _L),
    ("sequence_number", _L),
    ("session_id", _S),
    ("created_at", T.TimestampType()),
    ("ip_address", _S),
    ("city", _S),
    ("state", _S),
    ("postal_code", _S),
    ("browser", _S),
    ("traffic_source", _S),
    ("uri", _S),
    ("event_type", _S),
)

DINER_SALES = _struct(("customer_id", _S), ("order_date", _D), ("product_id", _I))
MEMBERS = _struct(("customer_id", _S), ("join_date", _D))
MENU = _struct(("product_id", _I), ("product_name", _S), ("price", T.DecimalType(18, 2)))

CUSTOMER_ORDERS = _struct(
    ("order_id", _L),
    ("customer_id", _L),
    ("pizza_id", _I),
    ("exclusions", _S),
    ("extras", _S),
    ("order_time", _S),
)

RUNNER_ORDERS = _struct(
    ("order_id", _L),
    ("runner_id", _L),
    ("pickup_time", _S),
    ("distance", _S),
    ("duration", _S),
    ("cancellation", _S),
)

RUNNERS = _struct(("runner_id", _L), ("registration_date", _D))

RUNNER_RATINGS = _struct(
    ("order_id", _L),
    ("customer_id", _L),
    ("runner_id", _L),
    ("rating", _S),
    ("rating_time", T.TimestampNTZType()),
)

PIZZA_NAMES = _struct(("pizza_id", _I), ("pizza_name", _S))
PIZZA_RECIPES = _struct(("pizza_id", _I), ("toppings", _S))
PIZZA_TOPPINGS = _struct(("topping_id", _I), ("topping_name", _S))

MONTHLY_SERIES = _struct(("series_id", _S), ("ds", _S), ("y", T.DoubleType()))

RAW_TABLES: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "diner_sales": DINER_SALES,
    "members": MEMBERS,
    "menu": MENU,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "monthly_series": MONTHLY_SERIES,
}

# Clean tables written by the load jobs.
CLEAN_LINES = _struct(
    ("order_id", _L),
    ("line_no", _I),
    ("customer_id", _L),
    ("pizza_id", _I),
    ("exclusions", _S),
    ("extras", _S),
    ("order_time", T.TimestampNTZType()),
)

CLEAN_DELIVERIES = _struct(
    ("order_id", _L),
    ("runner_id", _L),
    ("pickup_time", T.TimestampNTZType()),
    ("distance", T.DoubleType()),
    ("duration", _I),
    ("cancellation", _S),
)

LOADED_RATINGS = _struct(
    ("id", _L),
    ("order_id", _L),
    ("customer_id", _L),
    ("runner_id", _L),
    ("rating", _I),
    ("rating_time", T.TimestampNTZType()),
)
