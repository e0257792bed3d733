"""Build small DataFrames from job arguments."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, filling missing columns with null.

    Unlike ``createDataFrame``, this starts no Python workers and lets the optimizer detect an empty result.
    """
    parsed = from_json(
        lit(json.dumps(rows, default=str)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if rows else df.limit(0)
