"""Reading raw tables under their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """Raised when stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Reject input whose column names, order or types differ from ``declared``.

    Nullability is not compared. Nothing is coerced: a mismatch raises.
    """
    found, wanted = _shape(df.schema), _shape(declared)
    if found != wanted:
        raise SchemaMismatch(f"{name}: expected columns {wanted}, found {found}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and enforce its declared schema.

    Only the Parquet footers are read here; the scan itself stays lazy, so later
    filters and projections are pushed into it.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, RAW_TABLES[name], name)
