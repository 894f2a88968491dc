"""Read the retail tables with declared schemas.

The declared schema is what the operators rely on. Parquet would silently fill
a missing column with nulls, so before trusting the declared schema the file
footer's schema is checked (footer only; no data is read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.schema import TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    # Timestamps with and without zone both read as instants here.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, stamps) and isinstance(wanted, stamps):
        return True
    if isinstance(found, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return _compatible(found.elementType, wanted.elementType)
    if isinstance(found, T.StructType) and isinstance(wanted, T.StructType):
        names = {f.name: f.dataType for f in found.fields}
        return all(f.name in names and _compatible(names[f.name], f.dataType) for f in wanted.fields)
    return False


def validate_schema(found: T.StructType, wanted: T.StructType, what: str) -> None:
    """Raise MissingColumnError unless every wanted column exists with a usable type."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in wanted.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{what}: missing required columns {missing}")
    wrong = [f.name for f in wanted.fields if not _compatible(have[f.name], f.dataType)]
    if wrong:
        raise MissingColumnError(f"{what}: columns with unexpected types {wrong}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking the stored schema has every column."""
    found = spark.read.format(fmt).load(path).schema
    validate_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the four retail tables from ``data_dir``, with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_sales_raw")


def field_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_options")


def filter_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genai_filter_outputs")


def yoy_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yoy_questions")
