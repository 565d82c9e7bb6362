"""The kitchen audit sets the right rows aside; all rows are made up."""

import json

from marketlens.operators.audit import FAILURES, audit
from marketlens.sources.storage import Store


def test_failing_rows_are_stored_with_their_check(spark, scratch):
    at = "01/03/2021 12:00:00"
    lines = [(1, 5, 1, "2, 3", None, at), (1, 5, 1, "2, 3", None, at), (2, 5, 9, "42,x", "42", at), (2, 5, 9, "42,x", "42", at), (3, 6, 1, "null", " , ", at)]
    dispatches = [(1, 1, "01/03/2021 11:59:00", "5km", "9", None), (2, 8, None, "5,5", None, "null"), (4, 1, None, None, None, "Store Cancellation")]
    tables = {
        "customer_orders": spark.createDataFrame(
            lines, "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time string"),
        "runner_orders": spark.createDataFrame(
            dispatches, "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"),
        "runner_ratings": spark.createDataFrame(
            [(k, 5, 1, "4", None) for k in (1, 1, 2, 3, 4)], "order_id long, customer_id long, runner_id long, rating string, rating_time timestamp_ntz"),
        "runners": spark.createDataFrame([(1,)], "runner_id long"),
        "pizza_names": spark.createDataFrame([(1, "Meat")], "pizza_id int, pizza_name string"),
        "pizza_toppings": spark.createDataFrame([(2, "Ham"), (3, "Olive")], "topping_id int, topping_name string"),
    }
    store = Store(scratch)
    found = {r.check_name: (r.checked, r.failed) for r in audit(tables, store).collect()}
    assert found == {
        "unknown_pizza": (5, 2), "unknown_topping": (5, 2), "not_dispatched": (5, 1), "unreadable_delivery": (3, 1),
        "unknown_runner": (3, 1), "no_lines": (3, 1), "early_pickup": (2, 1), "rated_undelivered": (4, 2)}
    stored = [(r.check_name, json.loads(r.row)) for r in store.read(spark, FAILURES).collect()]
    assert [row["distance"] for name, row in stored if name == "unreadable_delivery"] == ["5,5"]
    assert sorted(row["order_id"] for name, row in stored if name == "rated_undelivered") == [3, 4]
