"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feederlens.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema.

    Parquet files carry their own schema; the declared one is applied so that a
    file written with other types fails here instead of deep inside a plan.
    ``required`` lists columns whose absence is an error (raised as ValueError,
    naming the missing columns).
    """
    path = table_path(base_dir, name)
    if required:
        # A declared schema would fill a missing column with nulls, so the
        # check reads the files' own schema (footer metadata only).
        check_columns(spark.read.parquet(path), required, name)
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def check_columns(df: DataFrame, required: list[str], what: str = "table") -> None:
    """Fail, naming them, when required columns are missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
