"""Create small DataFrames without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, from dictionaries."""
    sql_args = {"rows": json.dumps(list(rows))}
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{ddl}>>'))", args=sql_args
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")
