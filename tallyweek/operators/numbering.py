"""Global row numbering for DataFrames of any size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyweek.storage.workspace import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend a 1-based row number column ordered by ``order_by``, which must have no ties.

    An unpartitioned window would run in a single task. Instead, a range-partitioned sort is used, and one
    offset per partition converts its row IDs into global row numbers.
    """
    id_columns = {"range": spark_partition_id(), "row": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns), "ordered")
    partition_stats = sorted(
        sorted_df.groupBy("range").agg(F.min("row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "range")
    return sorted_df.select((col("row") + offset).alias(output_column), *df.columns)
