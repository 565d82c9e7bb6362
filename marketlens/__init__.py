"""marketlens: commerce analytics as lazy Spark DataFrame jobs.

Four families of analysis, each a set of ``DataFrame -> DataFrame`` operators:

* clickstream: sessions, bounce, conversion and funnels over web events;
* loyalty: spend, favourite dishes, membership and points of diner customers;
* orders and delivery: cleaning raw order feeds, volumes, timing, ingredients, revenue;
* forecasting: a trend-plus-seasonality model fitted to many series at once, with a
  distributed hyperparameter search.

``marketlens.sources`` reads and stores tables, ``marketlens.operators`` holds the
operators, ``marketlens.plans`` wires sources to operators as runnable jobs of
``(spark, data_dir)``, and ``marketlens.streaming`` keeps results current as events arrive.
"""

__version__ = "0.1.0"
