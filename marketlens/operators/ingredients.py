"""Bill of materials: recipes, extras and exclusions resolved to topping names.

Recipes, exclusions and extras are comma-separated id lists parsed into ``array<int>``.
Lines are never paired with every topping: each line explodes only the ids it lists and
looks them up in the topping catalog with an equi-join, which Spark broadcasts while the
catalog stays under its broadcast size threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import id_list


def _toppings(toppings: DataFrame) -> DataFrame:
    return toppings.select("topping_id", "topping_name")


def _sorted_names(entries: Column) -> Column:
    """Names of an array of (topping_id, topping_name) structs in id order."""
    return F.array_sort(entries).getField("topping_name")


def recipe_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each recipe's topping names in ascending id order joined by ', '.

    A repeated id appears twice; unknown ids are left out; a recipe with only unknown
    ids gets NULL.
    """
    ids = recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
    named = ids.join(_toppings(toppings), "topping_id", "inner")
    lists = named.groupBy("pizza_id").agg(
        F.array_join(_sorted_names(F.collect_list(F.struct("topping_id", "topping_name"))), ", ").alias("topping")
    )
    out = recipes.select("pizza_id").join(lists, "pizza_id", "left").join(
        names.select("pizza_id", "pizza_name"), "pizza_id", "left"
    )
    return out.select("pizza_id", "pizza_name", "topping").orderBy("pizza_id")


def _top_listed(lines: DataFrame, toppings: DataFrame, column: str, out_name: str) -> DataFrame:
    """The topping(s) listed most often in ``column``, ranked on distinct (order, pizza, name).

    Every listed id is an entry (repeats included); unknown ids form one NULL-named
    group. The rank runs over the per-topping aggregate, a table of catalog size.
    """
    entries = lines.where(F.col(column).isNotNull()).select(
        "order_id", "pizza_id", F.explode(id_list(column)).alias("topping_id")
    )
    named = entries.join(_toppings(toppings), "topping_id", "left")
    per_topping = named.groupBy("topping_name").agg(
        F.count_distinct(F.struct("order_id", "pizza_id", "topping_name")).alias("d"),
        F.count(F.lit(1)).alias("n"),
    )
    ranked = per_topping.withColumn("r", F.rank().over(Window.orderBy(F.desc("d"))))
    return ranked.where(F.col("r") == 1).select(
        F.col("topping_name").alias(out_name), F.col("n").alias("number_of_pizzas")
    )


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most commonly added extra topping(s), ties kept, cancelled lines included."""
    return _top_listed(lines, toppings, "extras", "extra_topping")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most commonly excluded topping(s), ties kept, cancelled lines included."""
    return _top_listed(lines, toppings, "exclusions", "excluded_topping")


def line_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """A label per line such as 'Harbour - Exclude Feta - Extra Basil, Rocket'.

    The label keeps its established spacing: an unchanged pizza ends with a space and
    an extras-only label has two spaces before the dash. Exclusions and extras are sets
    here (repeats and unknown ids ignored), written in topping id order. Each line
    explodes its tagged ids with ``explode_outer`` (an unchanged line yields one empty
    entry), the ids are looked up, and one aggregate per line builds the label.
    """
    named = lines.join(names.select("pizza_id", "pizza_name"), "pizza_id", "inner")
    empty = F.array().cast("array<int>")

    def tag(column: str, kind: str) -> Column:
        ids = F.array_distinct(F.coalesce(id_list(column), empty))
        return F.arrays_zip(F.array_repeat(F.lit(kind), F.size(ids)).alias("kind"), ids.alias("topping_id"))

    tagged = F.concat(tag("exclusions", "E"), tag("extras", "X"))
    entries = named.select("order_id", "line_no", "pizza_name", F.explode_outer(tagged).alias("e")).select(
        "order_id", "line_no", "pizza_name", F.col("e.kind").alias("kind"), F.col("e.topping_id").alias("topping_id")
    )
    looked_up = entries.join(_toppings(toppings), "topping_id", "left")

    def listed(kind: str) -> Column:
        picked = F.collect_list(
            F.when((F.col("kind") == kind) & F.col("topping_name").isNotNull(), F.struct("topping_id", "topping_name"))
        )
        return F.array_join(_sorted_names(picked), ", ")

    parts = looked_up.groupBy("order_id", "line_no", "pizza_name").agg(
        listed("E").alias("E"), listed("X").alias("X")
    )
    label = F.concat(
        F.col("pizza_name"),
        F.lit(" "),
        F.when(F.col("E") != "", F.concat(F.lit("- Exclude "), F.col("E"))).otherwise(F.lit("")),
        F.when(F.col("X") != "", F.concat(F.lit(" - Extra "), F.col("X"))).otherwise(F.lit("")),
    )
    return parts.select("order_id", "line_no", label.alias("pizza_name_exclusions_and_extras"))


def topping_quantities(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per (line, listed topping id) with its quantity ``q`` on that line.

    ``q`` = [in the recipe and not excluded] + [in the extras], with every list taken as a
    set. Only ids the line actually lists appear; unknown ids are dropped by the caller's
    catalog join. Lines need ``pizza_id``, ``exclusions`` and ``extras``.
    """
    empty = F.array().cast("array<int>")
    recipe = recipes.select("pizza_id", F.array_distinct(id_list("toppings")).alias("recipe_ids"))
    with_recipe = lines.join(recipe, "pizza_id", "inner")
    base = F.array_except("recipe_ids", F.coalesce(id_list("exclusions"), empty))
    extra = F.array_distinct(F.coalesce(id_list("extras"), empty))
    with_sets = with_recipe.withColumn("_base", base).withColumn("_extra", extra)
    keep = [c for c in lines.columns]
    listed = with_sets.select(*keep, "_base", "_extra", F.explode(F.array_union("_base", "_extra")).alias("topping_id"))
    q = F.array_contains("_base", F.col("topping_id")).cast("int") + F.array_contains(
        "_extra", F.col("topping_id")
    ).cast("int")
    return listed.select(*keep, "topping_id", q.alias("q"))


def line_ingredients(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per line, 'Name: 2xA,B,C': the ingredients after exclusions and extras.

    Entries sort in binary order, so doubled ones ('2x...') come first; a line left with
    no topping has no row.
    """
    named = lines.join(names.select("pizza_id", "pizza_name"), "pizza_id", "inner")
    qty = topping_quantities(named.select("order_id", "line_no", "pizza_id", "pizza_name", "exclusions", "extras"), recipes)
    looked_up = qty.join(_toppings(toppings), "topping_id", "inner")
    entry = F.when(F.col("q") == 2, F.concat(F.lit("2x"), F.col("topping_name"))).otherwise(F.col("topping_name"))
    per_line = looked_up.groupBy("order_id", "line_no", "pizza_name").agg(
        F.array_join(F.array_sort(F.collect_list(entry)), ",").alias("items")
    )
    return per_line.select(
        "order_id", "line_no", F.concat(F.col("pizza_name"), F.lit(": "), F.col("items")).alias("all_ingredient")
    )


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Total quantity of each topping over delivered lines, most used first; unused get 0.

    Quantities are summed by topping id straight from the exploded lines (a partial
    aggregate over a catalog-sized key), then joined to the catalog.
    """
    ok = deliveries.where(F.col("cancellation").isNull()).select("order_id")
    kept = (
        lines.select("order_id", "pizza_id", "exclusions", "extras")
        .join(ok, "order_id", "left_semi")
        .join(names.select("pizza_id"), "pizza_id", "left_semi")
    )
    used = topping_quantities(kept, recipes).groupBy("topping_id").agg(F.sum("q").alias("total"))
    out = _toppings(toppings).join(used, "topping_id", "left")
    return out.select(
        "topping_id", "topping_name", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_ingredients")
    ).orderBy(F.desc("total_ingredients"), F.asc("topping_id"))
