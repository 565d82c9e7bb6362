"""Column profile of a table: type and present/missing counts per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type name, non-NULL and NULL counts.

    All counts come from one aggregate pass over the table (every row, copies
    included); the one-row result is then turned into one row per column.
    """
    counts = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *counts)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
            (F.col("rows") - F.col(f"c{i}")).alias("null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return totals.select(F.inline(F.array(*entries)))
